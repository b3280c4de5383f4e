WITH prices AS (
    SELECT symbol, trade_date, close_price FROM stock_prices
    WHERE close_price > 0 AND NOT isnan(close_price)
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, close_price DESC) = 1
), scaled AS (
    SELECT symbol, trade_date, coalesce(
        (close_price - min(close_price) OVER s) / nullif(max(close_price) OVER s - min(close_price) OVER s, 0), 0
    ) AS price
    FROM (SELECT * FROM prices UNION ALL SELECT '^INDEX', trade_date, index_value FROM index_prices)
    WINDOW s AS (PARTITION BY symbol)
), dated AS (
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
), mood AS (
    SELECT news_date AS trade_date, avg(s / sqrt(s * s + 15)) AS sentiment FROM scored GROUP BY 1
), windows AS (
    SELECT symbol, trade_date, list(price) OVER w AS prices, list(coalesce(sentiment, 0)) OVER w AS sentiments,
        price AS target
    FROM scaled LEFT JOIN mood USING (trade_date)
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING)
)
SELECT *, if(
    row_number() OVER (PARTITION BY symbol ORDER BY trade_date) <= floor(0.8 * count(*) OVER (PARTITION BY symbol)),
    'train', 'test'
) AS split
FROM windows WHERE len(prices) = 15
