WITH lines AS (
    SELECT file_path, line_no, landed_at FROM point_lines UNION ALL SELECT file_path, line_no, landed_at FROM observation_lines
), landed AS (
    SELECT file_path, landed_at, list_sort(list_distinct(list(line_no))) AS numbers FROM lines GROUP BY ALL
), checked AS (
    SELECT l.*, l.numbers = range(1, CAST(m.line_count AS BIGINT) + 1) AS complete
    FROM landed l LEFT JOIN landing_manifests m ON l.file_path = m.file_path
), files AS (
    SELECT file_path, count(*) AS landings, max(landed_at) FILTER (WHERE complete) AS released_at FROM checked GROUP BY ALL
)
SELECT coalesce(m.file_path, f.file_path) AS file_path, m.line_count, coalesce(f.landings, 0) AS landings, f.released_at,
       CASE WHEN f.released_at IS NOT NULL THEN 'complete' WHEN f.file_path IS NULL THEN 'missing'
            WHEN m.file_path IS NULL THEN 'unannounced' ELSE 'mismatch' END AS status
FROM landing_manifests m FULL JOIN files f ON m.file_path = f.file_path
