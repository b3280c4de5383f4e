WITH texts AS (
    SELECT DISTINCT review_id, business_id, text FROM reviews WHERE business_id IS NOT NULL
), tokens AS (
    SELECT * FROM (
        SELECT business_id, unnest(words) AS word
        FROM (SELECT *, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+') AS words FROM texts)
    ) WHERE word NOT IN (SELECT word FROM lexicon WHERE is_stop)
), weights AS (
    SELECT business_id, word, count(*) AS term_count, count(*) OVER (PARTITION BY word) AS doc_count,
        term_count * ln(((SELECT count(DISTINCT business_id) FROM texts) + 1) / (doc_count + 1)) AS tfidf
    FROM tokens GROUP BY business_id, word QUALIFY doc_count >= 2
)
SELECT * FROM weights
