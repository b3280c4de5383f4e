WITH prices AS (
    SELECT symbol, trade_date, close_price FROM stock_prices
    WHERE close_price > 0 AND NOT isnan(close_price)
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, close_price DESC) = 1
), timed AS (
    SELECT *, CASE
        WHEN regexp_full_match(created_at, '[A-Za-z]{3} [A-Za-z]{3} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4}')
        THEN try_strptime(created_at[5:19] || created_at[26:30], '%b %d %H:%M:%S %Y')
            - to_minutes((created_at[21] || '1')::INT * (created_at[22:23]::INT * 60 + created_at[24:25]::INT))
        END AS moment
    FROM tweets
), mentions AS (
    SELECT tweet_id, moment::DATE AS tweet_day, unnest(regexp_extract_all(text, '\$([A-Z]+(?:\.[A-Z]+)?)', 1)) AS symbol
    FROM timed
), rolled AS (
    SELECT tweet_id, tweet_day, symbol, min(trade_date) AS trade_date
    FROM mentions JOIN prices USING (symbol) WHERE trade_date >= tweet_day GROUP BY ALL
)
SELECT symbol, trade_date, count(DISTINCT tweet_id) AS tweet_count, close_price
FROM rolled JOIN prices USING (symbol, trade_date) GROUP BY ALL
