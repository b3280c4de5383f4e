WITH articles AS (
    SELECT DISTINCT article_id, section, content FROM news_articles WHERE section IS NOT NULL
), counts AS (
    SELECT article_id, section, word, count(*) AS occurrences
    FROM (SELECT *, unnest(regexp_extract_all(lower(content), '[\p{L}\p{N}_]+')) AS word FROM articles)
    WHERE word NOT IN (SELECT word FROM lexicon WHERE is_stop)
    GROUP BY ALL
), vocabulary AS (
    SELECT word, row_number() OVER (ORDER BY sum(occurrences) DESC, word) - 1 AS word_id
    FROM counts GROUP BY word
    HAVING ln((SELECT count(*) FROM articles) / count(*)) BETWEEN 2 AND 7
)
SELECT article_id, section, word_id, word, occurrences FROM counts JOIN vocabulary USING (word)
