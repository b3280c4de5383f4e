WITH tokens AS (
    SELECT doc_id, unnest(regexp_extract_all(
        regexp_replace(lower(text), '[^\p{L}\p{M}\p{Z}\p{P}\t\n\r]', '', 'g'), '[\p{L}\p{M}_]+'
    )) AS word
    FROM documents
), counts AS (
    SELECT word, count(*) AS term_count, count(DISTINCT doc_id) AS doc_count, (SELECT count(text) FROM documents) AS n
    FROM tokens GROUP BY word
)
SELECT word, row_number() OVER (ORDER BY term_count DESC, word) - 1 AS word_id, term_count, doc_count,
    ln(n / doc_count) AS idf
FROM counts WHERE term_count >= 5 AND 10 * doc_count <= 3 * n
