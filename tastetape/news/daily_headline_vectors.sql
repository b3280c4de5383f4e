WITH articles AS (SELECT DISTINCT * FROM news_articles), tokens AS (
    SELECT * FROM (
        SELECT published_at::DATE AS news_date, unnest(words) AS word
        FROM (SELECT *, regexp_extract_all(lower(headline), '[\p{L}\p{N}_]+') AS words FROM articles)
    ) WHERE word NOT IN (SELECT word FROM lexicon WHERE is_stop)
), means AS (
    SELECT news_date, axis, avg(x) AS x, count(*) AS n,
        (SELECT min(trade_date) FROM index_prices WHERE trade_date >= news_date) AS trade_date
    FROM (
        SELECT news_date, unnest(embedding)::DOUBLE AS x, generate_subscripts(embedding, 1) AS axis
        FROM tokens JOIN lexicon USING (word)
    ) GROUP BY news_date, axis
)
SELECT trade_date, max(days)::INT AS news_days, max(n)::BIGINT AS word_count, list(x ORDER BY axis) AS day_vector
FROM (SELECT trade_date, axis, count(*) AS days, sum(n) AS n, avg(x) AS x FROM means GROUP BY ALL)
WHERE trade_date IS NOT NULL GROUP BY trade_date
