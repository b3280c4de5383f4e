SELECT category, count(*) AS listings,
    count(*) FILTER (
        abs(latitude::DOUBLE - 36.181271) <= 0.015 AND abs(longitude::DOUBLE + 115.134132) <= 0.015
    ) AS area_listings,
    category ILIKE '%food%' OR category ILIKE '%restaurant%' AS is_food
FROM (
    SELECT *, trim(unnest(string_split(coalesce(categories, 'Empty'), ',')), ' ') AS category
    FROM businesses WHERE is_open = 1
) WHERE category <> '' GROUP BY category
