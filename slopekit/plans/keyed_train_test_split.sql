-- Usable current points with their seeded md5 bucket and test flag.
WITH cur AS (
    SELECT * FROM risk_points
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY updated_at DESC, record_id DESC) = 1
), usable AS (
    SELECT * FROM cur
    WHERE label IS NOT NULL AND isfinite(label) AND features IS NOT NULL AND len(features) = 10
      AND len(list_filter(features, lambda x: x IS NULL OR NOT isfinite(x))) = 0
)
SELECT point_id, scheme_id,
       ('0x' || substr(md5('42:' || CAST(point_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 AS bucket,
       ('0x' || substr(md5('42:' || CAST(point_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.1 AS is_test
FROM usable
