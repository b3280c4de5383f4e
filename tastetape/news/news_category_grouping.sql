WITH RECURSIVE names AS (
    SELECT category, count(DISTINCT article_id) AS articles,
        regexp_extract_all(regexp_replace(lower(category), '[^\p{L}\p{N}_\s\p{Z}]', '', 'g'), '[^\s\p{Z}]+') AS tokens
    FROM news_articles WHERE category NOT IN ('', 'None') GROUP BY category
), links AS (
    SELECT a.category AS source, b.category AS target
    FROM names a JOIN names b ON list_has_any(a.tokens, b.tokens)
        AND 2 * least(len(a.tokens), len(b.tokens)) >= greatest(len(a.tokens), len(b.tokens))
), reach(category, other) AS (
    SELECT category, category FROM names
    UNION SELECT category, target FROM reach JOIN links ON source = other
), grouped AS (
    SELECT reach.category, first(other ORDER BY length(other) DESC, other) AS group_name,
        sum(articles)::BIGINT AS group_articles
    FROM reach JOIN names ON names.category = other GROUP BY reach.category
)
SELECT category, group_name, articles, group_articles,
    dense_rank() OVER (ORDER BY group_articles DESC, group_name)::INT AS group_rank
FROM names JOIN grouped USING (category)
