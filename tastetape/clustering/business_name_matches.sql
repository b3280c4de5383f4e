WITH named AS (
    SELECT * FROM (SELECT business_id, postal_code, lower(trim(name, ' ')) AS name FROM businesses)
    WHERE name <> '' AND postal_code <> ''
), letters AS (
    SELECT business_id, unnest(regexp_extract_all(name, '(?s).')) AS c, unnest(range(length(name))) AS p FROM named
), twos AS (
    SELECT business_id, a.c || b.c AS c, b.p FROM letters a JOIN letters b USING (business_id) WHERE a.p < b.p
), threes AS (
    SELECT business_id, a.c || b.c AS c, b.p FROM twos a JOIN letters b USING (business_id) WHERE a.p < b.p
), profiles AS (
    SELECT business_id, postal_code, c, count(*) / sqrt(sum(count(*) ** 2) OVER (PARTITION BY business_id)) AS x
    FROM (FROM letters UNION ALL FROM twos UNION ALL FROM threes) JOIN named USING (business_id)
    GROUP BY business_id, postal_code, c
), matches AS (
    SELECT a.business_id AS business_a, b.business_id AS business_b, postal_code, sum(a.x * b.x) AS kernel
    FROM profiles a JOIN profiles b USING (postal_code, c) WHERE a.business_id < b.business_id
    GROUP BY ALL HAVING round(sum(a.x * b.x), 9) >= 0.7
), spelt AS (
    SELECT matches.*, regexp_extract_all(a.name, '(?s).') AS s, regexp_extract_all(b.name, '(?s).') AS t,
        regexp_extract_all(a.name, '[^ ]+') AS u, regexp_extract_all(b.name, '[^ ]+') AS v
    FROM matches JOIN named a ON a.business_id = business_a JOIN named b ON b.business_id = business_b
)
-- DuckDB counts edits in bytes, so each code point is first replaced by a one-byte stand-in.
SELECT business_a, business_b, postal_code, kernel,
    levenshtein(
        array_to_string(list_transform(s, lambda c: chr(list_position(s || t, c))), ''),
        array_to_string(list_transform(t, lambda c: chr(list_position(s || t, c))), '')
    )::INT AS edit_distance,
    len(list_intersect(u, v)) / len(list_distinct(u || v)) AS jaccard
FROM spelt
