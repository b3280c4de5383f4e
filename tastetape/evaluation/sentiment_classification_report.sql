WITH rated AS (
    SELECT DISTINCT review_id, stars, text FROM reviews WHERE stars BETWEEN 1 AND 5
), scored AS (
    SELECT rated.*, coalesce(total, 0) AS s
    FROM rated LEFT JOIN (
        SELECT review_id, sum(valence) AS total
        FROM (SELECT review_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+')) AS word FROM rated)
        JOIN lexicon USING (word) GROUP BY review_id
    ) USING (review_id)
), classes AS (
    SELECT unnest(['negative', 'neutral', 'positive']) AS label, unnest([-1, 0, 1]) AS code
), counts AS (
    SELECT label, count(s) AS support, count(*) FILTER (s < 0) AS as_negative, count(*) FILTER (s = 0) AS as_neutral,
        count(*) FILTER (s > 0) AS as_positive,
        coalesce((SELECT avg((sign(stars - 3) = code)::INT) FROM scored WHERE sign(s) = code), 1) AS precision_score,
        coalesce(avg((sign(s) = code)::INT), 1) AS recall_score
    FROM classes LEFT JOIN scored ON sign(stars - 3) = code GROUP BY label, code
)
SELECT *, coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1,
    (SELECT avg((sign(s) = sign(stars - 3))::INT) FROM scored) AS accuracy
FROM counts
