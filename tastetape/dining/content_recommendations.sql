WITH texts AS (
    SELECT DISTINCT review_id, business_id, text FROM reviews WHERE business_id IS NOT NULL
), tokens AS (
    SELECT * FROM (
        SELECT business_id, unnest(words) AS word
        FROM (SELECT *, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+') AS words FROM texts)
    ) WHERE word NOT IN (SELECT word FROM lexicon WHERE is_stop)
), means AS (
    SELECT business_id, axis, avg(x) AS x
    FROM (
        SELECT business_id, unnest(embedding)::DOUBLE AS x, generate_subscripts(embedding, 1) AS axis
        FROM tokens JOIN lexicon USING (word)
    ) GROUP BY ALL
), similarities AS (
    SELECT a.business_id, b.business_id AS neighbour_id,
        round(sum(a.x * b.x) / sqrt(sum(a.x * a.x) * sum(b.x * b.x)), 12) AS similarity
    FROM means a JOIN means b ON a.axis = b.axis AND a.business_id <> b.business_id
    GROUP BY ALL HAVING sum(a.x * a.x) > 0 AND sum(b.x * b.x) > 0
), neighbours AS (
    SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, neighbour_id)::INT AS neighbour_rank
    FROM similarities QUALIFY neighbour_rank <= 10
), likes AS (
    SELECT user_id, business_id FROM reviews WHERE stars >= 3 AND user_id IS NOT NULL
), offers AS (
    SELECT user_id, neighbour_id AS business_id, max(similarity) AS score
    FROM likes JOIN neighbours USING (business_id) GROUP BY user_id, neighbour_id
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, business_id)::INT AS pick_rank,
    business_id, score, name
FROM offers ANTI JOIN likes USING (user_id, business_id) LEFT JOIN businesses USING (business_id)
QUALIFY pick_rank <= 3
