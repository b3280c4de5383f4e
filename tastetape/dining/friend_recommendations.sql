WITH links AS (
    SELECT DISTINCT * FROM (
        SELECT user_id, trim(unnest(string_split(friends, ',')), ' ') AS friend_id FROM reviewers WHERE friends <> 'None'
    ) WHERE friend_id IN (SELECT user_id FROM reviewers)
), scores AS (
    SELECT links.user_id, business_id, count(DISTINCT review_id) AS friend_reviews
    FROM links JOIN reviews ON reviews.user_id = friend_id
    WHERE stars >= 4 AND business_id IS NOT NULL GROUP BY ALL
), picks AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY friend_reviews DESC, business_id)::INT AS pick_rank
    FROM scores ANTI JOIN reviews USING (user_id, business_id) QUALIFY pick_rank <= 3
)
SELECT user_id, pick_rank, business_id, friend_reviews, name, categories, latitude, longitude
FROM picks LEFT JOIN businesses USING (business_id)
