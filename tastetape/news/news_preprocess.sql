WITH articles AS (
    SELECT DISTINCT article_id, published_at::DATE AS news_date, headline,
        regexp_replace(regexp_replace(content, '^Supported by', ''), '^AdvertisementSupported by', '') AS content
    FROM news_articles WHERE published_at IS NOT NULL
), tokens AS (
    SELECT * FROM (
        SELECT article_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT *, regexp_extract_all(lower(content), '[\p{L}\p{N}_]+') AS words FROM articles)
    ) WHERE word NOT IN (SELECT word FROM lexicon WHERE is_stop)
), lemmatised AS (
    SELECT article_id, count(*)::INT AS content_length, list(coalesce(lemma, word) ORDER BY place) AS lemmas
    FROM tokens LEFT JOIN lexicon USING (word) GROUP BY article_id
)
SELECT * FROM articles JOIN lemmatised USING (article_id) WHERE content_length > 20 AND content_length < 1200
