WITH parts AS MATERIALIZED (
    SELECT regexp_split_to_array(entry, '[,:-]') AS p FROM (SELECT unnest(hours) AS entry FROM businesses)
    WHERE regexp_full_match(entry, '[A-Za-z]+,\d\d?:\d\d?-\d\d?:\d\d?')
), times AS (
    SELECT p[1] AS weekday, p[2]::INT * 60 + p[3]::INT AS opening_minute, p[4]::INT + p[5]::INT / 60 AS closing
    FROM parts
)
SELECT weekday, opening_minute, opening_minute / 60 AS opening_hour, count(*) AS entries,
    avg(closing) AS mean_closing_hour,
    row_number() OVER (ORDER BY count(*) DESC, weekday, opening_minute)::INT AS popularity_rank
FROM times GROUP BY weekday, opening_minute
