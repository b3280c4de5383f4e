WITH polar AS (
    SELECT DISTINCT review_id, (stars = 5)::INT AS label, text FROM reviews WHERE stars = 5 OR stars <= 2
), scored AS (
    SELECT polar.*, coalesce(total, 0) AS s
    FROM polar LEFT JOIN (
        SELECT review_id, sum(valence) AS total
        FROM (SELECT review_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+')) AS word FROM polar)
        JOIN lexicon USING (word) GROUP BY review_id
    ) USING (review_id)
), verdicts AS (
    SELECT threshold::INT AS threshold, label, (s >= threshold)::INT AS flagged
    FROM (SELECT *, unnest(range(-10, 11)) AS threshold FROM scored)
)
SELECT threshold, count(*) FILTER (flagged = 1 AND label = 1) AS true_positives,
    count(*) FILTER (flagged = 1 AND label = 0) AS false_positives,
    count(*) FILTER (flagged = 0 AND label = 1) AS false_negatives,
    count(*) FILTER (flagged = 0 AND label = 0) AS true_negatives,
    avg(label) FILTER (flagged = 1) AS precision_score, avg(flagged) FILTER (label = 1) AS recall_score,
    avg(flagged) FILTER (label = 0) AS false_positive_rate, 100 * avg(flagged) AS flagged_percent
FROM verdicts GROUP BY threshold
