SELECT * FROM reviews WHERE regexp_matches(review, '[^\t-\r\x85\pZ]')
