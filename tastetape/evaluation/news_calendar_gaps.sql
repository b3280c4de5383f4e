WITH days AS (
    SELECT DISTINCT publisher, published_at::DATE AS day FROM news_articles WHERE published_at IS NOT NULL
)
SELECT later.publisher, earlier.day + 1 AS first_day, later.day - 1 AS last_day,
    (later.day - earlier.day - 1)::INT AS days
FROM days AS later ASOF JOIN days AS earlier ON later.publisher = earlier.publisher AND later.day > earlier.day
WHERE later.day - earlier.day > 1
