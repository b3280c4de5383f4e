WITH pages_listed AS (
    SELECT file_id, publisher, unnest(found) AS page, generate_subscripts(found, 1) AS page_no
    FROM (
        SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS found
        FROM crawl_files WHERE kind = 'index' AND publisher IN ('gazette', 'courier')
    )
), entries AS (
    SELECT file_id, publisher, page_no, unnest(found) AS entry, generate_subscripts(found, 1) AS place
    FROM (SELECT *, json_extract(page, '$[*]') AS found FROM pages_listed)
), named AS (
    SELECT *, CASE publisher
        WHEN 'gazette'
        THEN json_extract_string(entry, ['$._id', '$.pub_date', '$.headline.main', '$.news_desk', '$.section_name'])
        ELSE json_extract_string(
            entry, ['$.id', '$.fields.firstPublicationDate', '$.fields.headline', '$.sectionId', '$.sectionName']
        ) END AS v
    FROM entries
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY page_no, place)::INT AS entry_no, publisher,
    v[1] AS story_id, try_cast(regexp_extract(v[2], '^\d{4}-\d\d-\d\d') AS DATE) AS news_date,
    v[3] AS headline, v[4] AS category, v[5] AS section
FROM named
