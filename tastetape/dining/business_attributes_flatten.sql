WITH entries AS (
    SELECT business_id, trim(split_part(entry, ',', 1), ' ') AS name,
        trim(substr(entry, instr(entry, ',') + 1), ' ') AS value
    FROM (SELECT business_id, unnest(attributes) AS entry FROM businesses) WHERE contains(entry, ',')
)
SELECT business_id, name AS attribute, value AS attribute_value FROM entries WHERE value NOT LIKE '{%}'
UNION ALL
SELECT business_id, name || '_' || trim(split_part(pair, ':', 1), ' '), trim(substr(pair, instr(pair, ':') + 1), ' ')
FROM (SELECT *, unnest(string_split(value[2:-2], ',')) AS pair FROM entries WHERE value LIKE '{%}')
WHERE contains(pair, ':')
