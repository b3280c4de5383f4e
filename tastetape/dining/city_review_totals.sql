SELECT city, sum(review_count)::BIGINT AS total_reviews,
    sum(review_count) FILTER (
        abs(latitude::DOUBLE - 36.181271) <= 0.015 AND abs(longitude::DOUBLE + 115.134132) <= 0.015
    )::BIGINT AS area_reviews,
    row_number() OVER (ORDER BY total_reviews DESC NULLS LAST, city NULLS LAST)::INT AS city_rank
FROM businesses WHERE is_open = 1 GROUP BY city
