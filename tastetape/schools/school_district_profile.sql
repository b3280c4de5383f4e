WITH split AS (
    SELECT record_id, dataset, CASE
        WHEN dataset = 'survey' THEN string_split(raw_line, chr(9))
        ELSE list_transform(
            regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"?|[^,]*),', 1),
            lambda x: CASE WHEN x LIKE '"%' THEN replace(regexp_replace(x[2:], '"$', ''), '""', '"') ELSE x END
        ) END AS f
    FROM school_records
), records AS (
    SELECT record_id, dataset, f,
        list_transform(f, lambda x: CASE WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)') THEN x::DOUBLE END) AS n,
        CASE WHEN dataset = 'class_size' THEN repeat('0', 2 - length(f[1])) || f[1] || f[2] ELSE f[1] END AS dbn
    FROM split
    WHERE CASE dataset
        WHEN 'exam' THEN len(f) = 6
        WHEN 'advanced' THEN len(f) = 5
        WHEN 'class_size' THEN len(f) = 6 AND f[3] = '09-12' AND f[4] = 'GEN ED'
        WHEN 'demographics' THEN len(f) = 5 AND f[2] = '20112012'
        WHEN 'graduation' THEN len(f) = 4 AND f[2] = 'Total Cohort' AND f[3] = '2006'
        WHEN 'directory' THEN len(f) = 3
        WHEN 'survey' THEN len(f) = 4
    END
), latest AS (
    SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY dataset, dbn ORDER BY record_id DESC) = 1
), schools AS (
    SELECT d.dbn, d.f AS directory, e.n AS exam, a.n AS advanced, m.n AS demographics, g.n AS graduation,
        s.n AS survey, e.n[4] + e.n[5] + e.n[6] AS total_score
    FROM latest d
    LEFT JOIN latest e ON e.dbn = d.dbn AND e.dataset = 'exam'
    LEFT JOIN latest a ON a.dbn = d.dbn AND a.dataset = 'advanced'
    LEFT JOIN latest m ON m.dbn = d.dbn AND m.dataset = 'demographics'
    LEFT JOIN latest g ON g.dbn = d.dbn AND g.dataset = 'graduation'
    LEFT JOIN latest s ON s.dbn = d.dbn AND s.dataset = 'survey'
    WHERE d.dataset = 'directory'
)
SELECT dbn[1:2] AS school_dist, count(*) AS schools, avg(total_score) AS mean_score, avg(share) AS mean_advanced_share,
    count(*) FILTER (demographics[3] < 1000 AND total_score < 1000) AS small_low,
    count(*) FILTER (demographics[5] > 65 AND total_score > 1400) AS female_high,
    count(*) FILTER (share > 0.3 AND total_score > 1700) AS selective
FROM (SELECT *, coalesce(advanced[3], 0) / nullif(demographics[3], 0) AS share FROM schools) GROUP BY 1
