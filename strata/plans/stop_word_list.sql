-- Distinct stop words with trailing white space removed, empty lines dropped.
SELECT DISTINCT regexp_replace(word, '[ \t\r\n\f\x0B]+$', '') AS word
FROM stop_words WHERE regexp_replace(word, '[ \t\r\n\f\x0B]+$', '') <> ''
