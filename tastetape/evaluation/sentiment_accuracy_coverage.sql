WITH polar AS (
    SELECT DISTINCT review_id, (stars = 5)::INT AS label, text FROM reviews WHERE stars = 5 OR stars <= 2
), scored AS (
    SELECT polar.*, coalesce(total, 0) AS s
    FROM polar LEFT JOIN (
        SELECT review_id, sum(valence) AS total
        FROM (SELECT review_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+')) AS word FROM polar)
        JOIN lexicon USING (word) GROUP BY review_id
    ) USING (review_id)
), running AS (
    SELECT row_number() OVER w AS covered, avg(((s > 0)::INT = label)::INT) OVER w AS accuracy
    FROM scored WINDOW w AS (ORDER BY abs(s) DESC, review_id)
), steps AS (
    SELECT p::INT AS coverage_percent, floor((SELECT count(*) FROM polar) * p / 100 + 0.5)::BIGINT AS covered
    FROM range(1, 101) AS percents(p)
), curve AS (
    SELECT *, (accuracy + lag(accuracy) OVER (ORDER BY coverage_percent)) / 2 AS strip
    FROM steps LEFT JOIN running USING (covered)
)
SELECT coverage_percent, covered, accuracy, CASE WHEN count(strip) OVER () = 99 THEN sum(strip) OVER () END AS area
FROM curve
