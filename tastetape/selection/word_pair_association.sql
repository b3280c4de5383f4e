WITH articles AS (
    SELECT DISTINCT article_id, headline FROM news_articles WHERE headline IS NOT NULL
), tokens AS (
    SELECT * FROM (
        SELECT article_id, unnest(words) AS word
        FROM (SELECT *, regexp_extract_all(lower(headline), '[\p{L}\p{N}_]+') AS words FROM articles)
    ) WHERE word NOT IN (SELECT word FROM lexicon WHERE is_stop)
), presence AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS df FROM (SELECT DISTINCT * FROM tokens)
), pairs AS (
    SELECT a.word AS word_a, b.word AS word_b, a.df AS count_a, b.df AS count_b, count(*) AS count_both
    FROM presence a JOIN presence b USING (article_id) WHERE a.word < b.word GROUP BY ALL
), cells AS (
    SELECT *, n + 0.04 AS t, (count_a + 0.02) / t AS pa, (count_b + 0.02) / t AS pb, count_both + 0.01 AS c11,
        count_a - count_both + 0.01 AS c10, count_b - count_both + 0.01 AS c01,
        n - count_a - count_b + count_both + 0.02 AS c00
    FROM (SELECT *, (SELECT count(*) FROM articles) AS n FROM pairs)
)
SELECT word_a, word_b, count_a, count_b, count_both,
    c11 * ln(c11 / (t * pa * pb)) + c10 * ln(c10 / (t * pa * (1 - pb)))
    + c01 * ln(c01 / (t * (1 - pa) * pb)) + c00 * ln(c00 / (t * (1 - pa) * (1 - pb))) AS g2
FROM cells
