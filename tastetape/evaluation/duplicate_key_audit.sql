WITH sizes AS (
    SELECT 'reviews' AS table_name, count(*) AS n FROM reviews GROUP BY review_id
    UNION ALL SELECT 'checkins', count(*) FROM checkins GROUP BY business_id
    UNION ALL SELECT 'tweets', count(*) FROM tweets GROUP BY tweet_id
    UNION ALL SELECT 'news_articles', count(*) FROM news_articles GROUP BY article_id
    UNION ALL SELECT 'stock_prices', count(*) FROM stock_prices GROUP BY symbol, trade_date
    UNION ALL SELECT unnest(['reviews', 'checkins', 'tweets', 'news_articles', 'stock_prices']), 0
)
SELECT table_name, sum(n)::BIGINT AS row_count, count(*) FILTER (n > 0) AS distinct_keys,
    row_count - distinct_keys AS duplicate_keys, max(n) AS max_rows_per_key
FROM sizes GROUP BY table_name
