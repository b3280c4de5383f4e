WITH grams AS (
    SELECT doc_id, lang, unnest(c[1:-3]) || unnest(c[2:-2]) || unnest(c[3:]) AS gram
    FROM (SELECT *, regexp_extract_all('>' || text || '<', '(?s).') AS c FROM documents WHERE text <> '')
)
SELECT lang, gram, count(*) AS occurrences, count(DISTINCT doc_id) AS doc_count FROM grams GROUP BY ALL
