WITH texts AS (SELECT DISTINCT review_id, text FROM reviews), tokens AS (
    SELECT * FROM (
        SELECT review_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT *, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+') AS words FROM texts)
    ) WHERE word NOT IN (SELECT word FROM lexicon WHERE is_stop)
), runs AS (
    SELECT review_id, [
        word,
        CASE WHEN lead(place) OVER w = place + 1 THEN word || '_' || lead(word) OVER w END,
        CASE WHEN lead(place, 2) OVER w = place + 2 THEN word || '_' || lead(word) OVER w || '_' || lead(word, 2) OVER w END
    ] AS grams
    FROM tokens WHERE regexp_full_match(word, '\p{L}+') WINDOW w AS (PARTITION BY review_id ORDER BY place)
)
SELECT gram, gram_size, count(*) AS occurrences, count(DISTINCT review_id) AS review_total
FROM (SELECT review_id, unnest(grams) AS gram, unnest([1, 2, 3]) AS gram_size FROM runs)
WHERE gram IS NOT NULL GROUP BY ALL HAVING count(*) >= 5
