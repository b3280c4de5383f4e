WITH pages_listed AS (
    SELECT file_id, publisher, unnest(found) AS page, generate_subscripts(found, 1) AS page_no
    FROM (
        SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS found
        FROM crawl_files WHERE kind = 'index' AND publisher IN ('gazette', 'courier')
    )
), entries AS (
    SELECT file_id, publisher, page_no, unnest(found) AS entry, generate_subscripts(found, 1) AS place
    FROM (SELECT *, json_extract(page, '$[*]') AS found FROM pages_listed)
), listed AS (
    SELECT publisher, replace(regexp_replace(url, '^https?://', ''), '/', ':') AS file_key, count(*) AS n
    FROM (SELECT publisher, if(publisher = 'gazette', entry ->> 'web_url', entry ->> 'webUrl') AS url FROM entries)
    WHERE url IS NOT NULL GROUP BY ALL
), downloaded AS (
    SELECT publisher, string_split(file_path, '/')[-1] AS file_key, count(*) AS n,
        first(file_id ORDER BY fetched_at DESC, file_id DESC) AS latest_file_id
    FROM crawl_files WHERE kind IN ('article', 'live') GROUP BY ALL
)
SELECT publisher, file_key, coalesce(listed.n, 0) AS times_listed, coalesce(downloaded.n, 0) AS downloads, latest_file_id
FROM listed FULL JOIN downloaded USING (publisher, file_key)
