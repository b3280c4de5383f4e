WITH visits AS (
    SELECT business_id, nullif(sum(coalesce(len(slots), 1)), 0)::BIGINT AS num_checkin FROM checkins GROUP BY ALL
)
SELECT business_id, name, address, city, state, postal_code, latitude, longitude, stars, review_count,
    len(list_filter(string_split(categories, ','), lambda c: c ILIKE '%food%' OR c ILIKE '%restaurant%'))
        AS num_category_restaurants,
    num_checkin
FROM businesses LEFT JOIN visits USING (business_id)
WHERE is_open = 1 AND num_category_restaurants > 0
    AND abs(latitude::DOUBLE - 36.181271) <= 0.015 AND abs(longitude::DOUBLE + 115.134132) <= 0.015
