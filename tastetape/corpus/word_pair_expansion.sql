WITH articles AS (SELECT DISTINCT * FROM news_articles), tokens AS (
    SELECT * FROM (
        SELECT article_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT *, regexp_extract_all(lower(headline), '[\p{L}\p{N}_]+') AS words FROM articles)
    ) WHERE word NOT IN (SELECT word FROM lexicon WHERE is_stop)
), features AS (
    SELECT article_id, word AS feature FROM tokens
    UNION ALL
    SELECT article_id, a.word || '+' || b.word FROM tokens a JOIN tokens b USING (article_id) WHERE a.place < b.place
)
SELECT article_id, feature, count(*)::INT AS occurrences FROM features GROUP BY ALL
