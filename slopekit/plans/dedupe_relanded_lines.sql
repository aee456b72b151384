-- One row per (file_path, line_no) of each file's latest landing.
WITH latest AS (SELECT file_path, max(landed_at) AS landed_at FROM point_lines GROUP BY file_path)
SELECT DISTINCT p.file_path, p.line_no, p.value, p.landed_at
FROM point_lines p JOIN latest l ON p.file_path = l.file_path AND p.landed_at = l.landed_at
