WITH articles AS (SELECT DISTINCT * FROM news_articles), tokens AS (
    SELECT * FROM (
        SELECT article_id, unnest(words) AS word
        FROM (SELECT *, regexp_extract_all(lower(content), '[\p{L}\p{N}_]+') AS words FROM articles)
    ) WHERE word NOT IN (SELECT word FROM lexicon WHERE is_stop)
), lengths AS (
    SELECT n, min(n) OVER () AS lo, max(n) OVER () AS hi FROM (SELECT count(*) AS n FROM tokens GROUP BY article_id)
), filled AS (
    SELECT CASE WHEN hi = lo THEN 0 WHEN n = hi THEN 999 ELSE 1000 * (n - lo) // (hi - lo) END AS bin, count(*) AS found
    FROM lengths GROUP BY 1
)
SELECT bin::INT AS bin, lo + bin * (hi - lo) / 1000 AS lower_edge, lo + (bin + 1) * (hi - lo) / 1000 AS upper_edge,
    coalesce(found, 0) AS articles
FROM (SELECT lo, hi, unnest(range(1000)) AS bin FROM (SELECT DISTINCT lo, hi FROM lengths)) LEFT JOIN filled USING (bin)
