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
), pairs AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date)
        <= floor(0.8 * count(*) OVER (PARTITION BY symbol)) AS trains
    FROM (SELECT *, price AS x, lead(price) OVER (PARTITION BY symbol ORDER BY trade_date) AS y FROM scaled)
    WHERE y IS NOT NULL
), lines AS (
    SELECT symbol, count(*) AS train_rows, if(min(x) = max(x), 0, regr_slope(y, x)) AS slope,
        if(min(x) = max(x), avg(y), regr_intercept(y, x)) AS intercept
    FROM pairs WHERE trains GROUP BY symbol
)
SELECT symbol, train_rows, count(*) AS test_rows, slope, intercept, avg((y - intercept - slope * x) ** 2) AS test_mse,
    CASE WHEN min(y) < max(y) THEN 1 - test_mse / var_pop(y) END AS test_r2
FROM pairs JOIN lines USING (symbol) WHERE NOT trains
GROUP BY symbol, train_rows, slope, intercept HAVING train_rows + count(*) >= 5
