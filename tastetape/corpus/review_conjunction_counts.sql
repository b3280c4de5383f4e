WITH texts AS (
    SELECT stars, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+') AS words
    FROM (SELECT DISTINCT review_id, stars, text FROM reviews)
), met AS (
    SELECT 'good&!not' AS conjunction, stars FROM texts WHERE 'good' IN words AND 'not' NOT IN words
    UNION ALL
    SELECT 'good&not', stars FROM texts WHERE 'good' IN words AND 'not' IN words
    UNION ALL
    SELECT 'bad&!good&!great', stars FROM texts WHERE 'bad' IN words AND NOT list_has_any(words, ['good', 'great'])
    UNION ALL
    SELECT 'chicken&cheese&burger', stars FROM texts WHERE list_has_all(words, ['chicken', 'cheese', 'burger'])
)
SELECT conjunction, stars, count(*) AS review_total FROM met GROUP BY ALL
