WITH articles AS (SELECT DISTINCT * FROM news_articles), tokens AS (
    SELECT * FROM (
        SELECT article_id, unnest(words) AS word
        FROM (SELECT *, regexp_extract_all(lower(content), '[\p{L}\p{N}_]+') AS words FROM articles)
    ) WHERE word NOT IN (SELECT word FROM lexicon WHERE is_stop)
)
SELECT word, count(DISTINCT article_id) AS doc_count, count(*) AS term_count,
    list_sort(list(DISTINCT article_id)) AS article_ids
FROM tokens GROUP BY word
