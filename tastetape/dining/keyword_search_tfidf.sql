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
), queries AS (
    SELECT unnest(['chicken cheese burger', 'breakfast omelet', 'Taco Lunch']) AS keywords
), query_tokens AS (
    SELECT * FROM (
        SELECT keywords, unnest(words) AS word
        FROM (SELECT *, regexp_extract_all(lower(keywords), '[\p{L}\p{N}_]+') AS words FROM queries)
    ) WHERE word NOT IN (SELECT word FROM lexicon WHERE is_stop)
), asked AS (
    SELECT keywords, word, weight / sqrt(sum(weight * weight) OVER (PARTITION BY keywords)) AS x
    FROM (
        SELECT keywords, word, sum(idf) AS weight
        FROM query_tokens JOIN (SELECT word, max(tfidf / term_count) AS idf FROM weights GROUP BY word) USING (word)
        WHERE idf > 0 GROUP BY ALL
    )
), offered AS (
    SELECT business_id, word, tfidf / sqrt(sum(tfidf * tfidf) OVER (PARTITION BY business_id)) AS y
    FROM weights WHERE tfidf > 0
)
SELECT keywords,
    row_number() OVER (PARTITION BY keywords ORDER BY round(sum(x * y), 9) DESC, business_id)::INT AS pick_rank,
    business_id, sum(x * y) AS score
FROM asked JOIN offered USING (word) GROUP BY keywords, business_id QUALIFY pick_rank <= 20
