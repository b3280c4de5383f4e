WITH articles AS (
    SELECT DISTINCT article_id, section, content FROM news_articles WHERE section IS NOT NULL
), counts AS (
    SELECT section, word, count(*) AS occurrences
    FROM (SELECT section, unnest(regexp_extract_all(lower(content), '[\p{L}\p{N}_]+')) AS word FROM articles)
    WHERE word NOT IN (SELECT word FROM lexicon WHERE is_stop)
    GROUP BY ALL
)
SELECT section, (row_number() OVER (PARTITION BY section ORDER BY occurrences DESC, word))::INT AS word_rank,
    word, occurrences,
    (occurrences + 1) / (sum(occurrences) OVER (PARTITION BY section) + (SELECT count(DISTINCT word) FROM counts))
        AS probability
FROM counts QUALIFY word_rank <= 100
