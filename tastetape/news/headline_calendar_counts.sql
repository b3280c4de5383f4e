WITH items AS (
    SELECT DISTINCT article_id, published_at AS t, coalesce(
        CASE WHEN contains(headline, ':') THEN nullif(lower(trim(split_part(headline, ':', 1), ' ')), '') END, '(none)'
    ) AS reason
    FROM news_articles WHERE published_at IS NOT NULL
), views AS (
    SELECT reason, unnest(['all', 'hour', 'weekday', 'day', 'month', 'date']) AS dimension, unnest([
        'all', strftime(t, '%H'), isodow(t)::VARCHAR, strftime(t, '%d'), strftime(t, '%Y-%m'), strftime(t, '%Y-%m-%d')
    ]) AS bucket
    FROM items
)
SELECT dimension, bucket, reason, count(*) AS articles,
    sum(count(*)) OVER (PARTITION BY dimension, bucket)::BIGINT AS bucket_articles
FROM views GROUP BY dimension, bucket, reason
