SELECT business_id, review_id, name, city, user_id, r.stars,
    try_cast(regexp_extract(review_date, '^\d{4}-\d\d-\d\d') AS DATE) AS review_date, text, useful, funny, cool
FROM businesses LEFT JOIN (SELECT DISTINCT * FROM reviews) r USING (business_id)
WHERE is_open = 1 AND (categories ILIKE '%food%' OR categories ILIKE '%restaurant%')
    AND abs(latitude::DOUBLE - 36.181271) <= 0.015 AND abs(longitude::DOUBLE + 115.134132) <= 0.015
