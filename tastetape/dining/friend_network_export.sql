WITH links AS (
    SELECT DISTINCT * FROM (
        SELECT user_id, review_count, trim(unnest(string_split(friends, ',')), ' ') AS friend_id
        FROM reviewers WHERE friends <> 'None'
    ) WHERE friend_id <> ''
), ranked AS (
    SELECT user_id, friend_id, dense_rank() OVER (ORDER BY review_count DESC NULLS LAST, user_id)::INT AS hub_rank,
        row_number() OVER (PARTITION BY user_id ORDER BY friend_id)::INT AS friend_index
    FROM links QUALIFY hub_rank <= 5
)
SELECT hub_rank, friend_index, unnest(['out', 'in']) AS direction, unnest([user_id, friend_id]) AS source_id,
    unnest([friend_id, user_id]) AS target_id, 'ABCDE'[hub_rank] || '-' || friend_index AS relationship
FROM ranked
