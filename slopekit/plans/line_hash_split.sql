-- Valid label,feature lines with a test flag from the md5 of '42:' || value.
WITH f AS (
    SELECT file_path, line_no, landed_at, value,
           CASE WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS fields
    FROM observation_lines
), t AS (
    SELECT *, list_transform(fields, lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS tf FROM f
)
SELECT file_path, line_no, landed_at,
       ('0x' || substr(md5('42:' || value), 1, 8))::BIGINT / 4294967296.0 < 0.1 AS is_test
FROM t
WHERE len(tf) >= 2
  AND len(list_filter(tf, lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                              OR NOT isfinite(TRY_CAST(x AS DOUBLE)))) = 0
