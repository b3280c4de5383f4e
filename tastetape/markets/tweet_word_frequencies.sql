WITH texts AS (
    SELECT regexp_replace(text, 'http[^ \t\n\r\f\v]*', '', 'g') AS text
    FROM (SELECT DISTINCT tweet_id, text FROM tweets WHERE lang = 'en')
), tokens AS (
    SELECT * FROM (
        SELECT unnest(words) AS word
        FROM (SELECT *, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+') AS words FROM texts)
    ) WHERE word NOT IN (SELECT word FROM lexicon WHERE is_stop)
)
SELECT word, count(*) AS occurrences, row_number() OVER (ORDER BY count(*) DESC, word)::INT AS word_rank
FROM tokens WHERE word NOT IN ('food', 'now', 'one', 'rt', 'url') GROUP BY word QUALIFY word_rank <= 1000
