WITH articles AS (
    SELECT DISTINCT article_id, published_at < '2018-06-01' AS is_early,
        regexp_extract_all(lower(content), '[\p{L}_][\p{L}_\p{Pd}\p{Nd}]*') AS words
    FROM news_articles
), tokens AS (
    SELECT * FROM (SELECT article_id, is_early, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM articles)
    WHERE length(word) >= 3
), vocabulary AS (
    SELECT word, (row_number() OVER (ORDER BY count(DISTINCT article_id) DESC, word) - 1)::INT AS id
    FROM tokens WHERE is_early GROUP BY word HAVING count(DISTINCT article_id) >= 2
)
SELECT article_id, coalesce(list(id ORDER BY place) FILTER (id IS NOT NULL), []) AS word_ids,
    (count(word) - count(id))::INT AS unknown_words
FROM articles LEFT JOIN tokens USING (article_id) LEFT JOIN vocabulary USING (word)
WHERE NOT articles.is_early GROUP BY article_id
