SELECT DISTINCT word FROM stop_words WHERE lang = 'en'
