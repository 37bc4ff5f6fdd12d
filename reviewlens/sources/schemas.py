"""Input table schemas. Each table is a Parquet file or directory named ``<table>.parquet``.

Declared columns that are missing from a table are read as null.
"""

REVIEWS = """
    row_id bigint, product_code string, review_id string, reviewer string, rating string,
    review string, colour string, review_date string, title string, scraped_at timestamp"""

REVIEW_PAGES = """
    page_id bigint, crawl_id bigint, product_code string, page_no int, url string,
    fetched_at timestamp, html string"""

REVIEW_EXPORTS = """
    file_id bigint, product_code string, file_name string, delivered_at timestamp,
    csv_text string"""

QUESTIONS = (
    "question_id bigint, product_code string, question string, asked_at timestamp"
)

TRANSLATIONS = """
    source_text string, source_lang string, translated_text string, translated_at timestamp"""

TAGGED_SENTENCES = """
    sentence_id bigint, tokens array<struct<word: string, pos_tag: string, iob: string>>"""

DOCUMENTS = "doc_id bigint, text string, lang string"

STOP_WORDS = "word string, lang string"

WORD_FORMS = "word string, pos_tag string, base_form string"

SENTIMENT_LEXICON = "word string, kind string, weight double"

ENTITY_NAMES = "phrase string, entity_type string"

WORD_VECTORS = "word string, embedding array<float>"
