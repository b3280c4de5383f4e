WITH articles AS (
    SELECT DISTINCT article_id, content FROM news_articles WHERE content IS NOT NULL
), tokens AS (
    SELECT * FROM (
        SELECT article_id, unnest(words) AS word
        FROM (SELECT *, regexp_extract_all(lower(content), '[\p{L}\p{N}_]+') AS words FROM articles)
    ) WHERE word NOT IN (SELECT word FROM lexicon WHERE is_stop)
), presence AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS df, ln(n / count(*) OVER (PARTITION BY word)) - 3 AS excess
    FROM (SELECT DISTINCT *, (SELECT count(*) FROM articles) AS n FROM tokens) QUALIFY excess > 0
), links AS (
    SELECT a.word, b.word AS linked_word, count(*) AS shared_articles, b.excess / a.excess * count(*) / a.df AS weight
    FROM presence a JOIN presence b USING (article_id) WHERE a.word <> b.word AND a.df > 5
    GROUP BY a.word, b.word, a.excess, b.excess, a.df
)
SELECT word, row_number() OVER (PARTITION BY word ORDER BY round(weight, 9) DESC, linked_word)::INT AS link_rank,
    linked_word, shared_articles, weight
FROM links WHERE round(weight, 9) >= 0.05 QUALIFY link_rank <= 10
