WITH dated AS (
    SELECT DISTINCT article_id, published_at::DATE AS news_date,
        CASE WHEN length(headline) > 3 THEN headline END AS headline
    FROM news_articles WHERE published_at IS NOT NULL
), scored AS (
    SELECT dated.*, coalesce(total, 0) AS s
    FROM dated LEFT JOIN (
        SELECT article_id, sum(valence) AS total
        FROM (SELECT article_id, unnest(regexp_extract_all(lower(headline), '[\p{L}\p{N}_]+')) AS word FROM dated)
        JOIN lexicon USING (word) GROUP BY article_id
    ) USING (article_id)
), buckets AS (
    SELECT unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 5 DAY))::DATE AS bucket_start
    FROM index_prices
), news AS (
    SELECT * FROM scored WHERE news_date IN (SELECT trade_date FROM index_prices)
)
SELECT bucket_start, count(*) FILTER (s > 0) AS positive, count(*) FILTER (s = 0) AS neutral,
    count(*) FILTER (s < 0) AS negative,
    positive / nullif(count(s), 0) AS positive_share, negative / nullif(count(s), 0) AS negative_share,
    (SELECT avg(index_value) FROM index_prices WHERE trade_date BETWEEN bucket_start AND bucket_start + 4) AS mean_index
FROM buckets LEFT JOIN news ON news_date BETWEEN bucket_start AND bucket_start + 4 GROUP BY bucket_start
