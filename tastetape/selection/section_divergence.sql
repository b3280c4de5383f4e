WITH articles AS (
    SELECT DISTINCT article_id, section, content FROM news_articles WHERE section IS NOT NULL
), tokens AS (
    SELECT * FROM (
        SELECT section, unnest(words) AS word
        FROM (SELECT *, regexp_extract_all(lower(content), '[\p{L}\p{N}_]+') AS words FROM articles)
    ) WHERE word NOT IN (SELECT word FROM lexicon WHERE is_stop)
), cells AS (
    SELECT section, unnest((SELECT list(DISTINCT word) FROM tokens)) AS word FROM (SELECT DISTINCT section FROM tokens)
), shares AS (
    SELECT section, word, (coalesce(n, 0) + 1) / sum(coalesce(n, 0) + 1) OVER (PARTITION BY section) AS p
    FROM cells LEFT JOIN (SELECT section, word, count(*) AS n FROM tokens GROUP BY ALL) USING (section, word)
)
SELECT a.section AS section_a, b.section AS section_b, -sum(a.p * ln(a.p)) AS entropy_a,
    sum(a.p * log2(a.p / b.p)) AS kl_bits,
    sum(a.p * log2(2 * a.p / (a.p + b.p)) + b.p * log2(2 * b.p / (a.p + b.p))) / 2 AS js_bits
FROM shares a JOIN shares b USING (word) WHERE a.section <> b.section GROUP BY ALL
