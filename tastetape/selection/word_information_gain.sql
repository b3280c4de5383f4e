WITH articles AS (
    SELECT DISTINCT article_id, section, content FROM news_articles WHERE section IS NOT NULL
), tokens AS (
    SELECT * FROM (
        SELECT article_id, section, unnest(words) AS word
        FROM (SELECT *, regexp_extract_all(lower(content), '[\p{L}\p{N}_]+') AS words FROM articles)
    ) WHERE word NOT IN (SELECT word FROM lexicon WHERE is_stop)
), sections AS (
    SELECT section, count(*) AS size, unnest((SELECT list(DISTINCT word) FROM tokens)) AS word
    FROM articles GROUP BY section
), cells AS (
    SELECT word, section, size, coalesce(n, 0) AS n,
        unnest((SELECT list_append(list(DISTINCT section), '(all)') FROM articles)) AS target
    FROM sections
    LEFT JOIN (SELECT word, section, count(DISTINCT article_id) AS n FROM tokens GROUP BY ALL) USING (word, section)
), classes AS (
    SELECT target, word, sum(size) AS size, sum(n) AS n,
        sum(sum(size)) OVER (PARTITION BY target, word) AS total, sum(sum(n)) OVER (PARTITION BY target, word) AS df
    FROM cells GROUP BY target, word, if(target IN ('(all)', section), section, NULL)
), gains AS (
    SELECT target, word, df::BIGINT AS doc_count, sum(
        CASE WHEN size > 0 THEN -(size) * log2((size) / (total)) ELSE 0 END
        - CASE WHEN n > 0 THEN -(n) * log2((n) / (df)) ELSE 0 END
        - CASE WHEN size - n > 0 THEN -(size - n) * log2((size - n) / (total - df)) ELSE 0 END
    ) / total AS gain
    FROM classes GROUP BY target, word, df, total
)
SELECT target, row_number() OVER (PARTITION BY target ORDER BY round(gain, 9) DESC, word)::INT AS word_rank,
    word, gain, doc_count
FROM gains QUALIFY word_rank <= 100
