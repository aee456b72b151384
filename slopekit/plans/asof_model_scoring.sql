-- Catalog validity: JSON object metadata with the model class and version '1.0'; linear models
-- with numFeatures equal to the weight count and finite weights and intercept; monotone models
-- with a boolean direction and at least one knot, finite distinct boundaries and finite
-- predictions monotone in that direction.
WITH cur AS (
    SELECT * FROM risk_points
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY updated_at DESC, record_id DESC) = 1
), usable AS (
    SELECT * FROM cur
    WHERE label IS NOT NULL AND isfinite(label) AND features IS NOT NULL AND len(features) = 10
      AND len(list_filter(features, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), meta AS (
    SELECT *, coalesce(json_valid(metadata) AND json_type(metadata) = 'OBJECT', false) AS is_object FROM model_catalog
), knot_order AS (
    SELECT model_id, boundary, prediction, lag(prediction) OVER (PARTITION BY model_id ORDER BY boundary) AS prev
    FROM isotonic_knots
), knot_checks AS (
    SELECT model_id, count(*) AS n_knots, count(DISTINCT boundary) AS n_boundaries,
           bool_and(isfinite(boundary)) AS finite_b, bool_and(isfinite(prediction)) AS finite_p,
           count(*) FILTER (WHERE prediction < prev) AS n_down, count(*) FILTER (WHERE prediction > prev) AS n_up
    FROM knot_order GROUP BY model_id
), validated AS (
    SELECT m.*,
           CASE
             WHEN m.kind = 'linear' THEN
               m.is_object AND json_extract_string(m.metadata, '$.class') = 'org.apache.spark.mllib.regression.LinearRegressionModel'
               AND json_type(m.metadata, '$.version') = 'VARCHAR' AND json_extract_string(m.metadata, '$.version') = '1.0'
               AND json_type(m.metadata, '$.numFeatures') IN ('UBIGINT', 'BIGINT')
               AND m.weights IS NOT NULL AND CAST(json_extract(m.metadata, '$.numFeatures') AS BIGINT) = len(m.weights)
               AND len(list_filter(m.weights, lambda x: x IS NULL OR NOT isfinite(x))) = 0
               AND m.intercept IS NOT NULL AND isfinite(m.intercept)
             WHEN m.kind = 'isotonic' THEN
               m.is_object AND json_extract_string(m.metadata, '$.class') = 'org.apache.spark.mllib.regression.IsotonicRegressionModel'
               AND json_type(m.metadata, '$.version') = 'VARCHAR' AND json_extract_string(m.metadata, '$.version') = '1.0'
               AND json_type(m.metadata, '$.isotonic') = 'BOOLEAN'
               AND coalesce(k.n_knots, 0) > 0 AND k.finite_b AND k.n_boundaries = k.n_knots AND k.finite_p
               AND CASE WHEN CAST(json_extract(m.metadata, '$.isotonic') AS BOOLEAN) THEN k.n_down = 0 ELSE k.n_up = 0 END
             ELSE false
           END AS valid
    FROM meta m LEFT JOIN knot_checks k ON m.model_id = k.model_id
), models AS (
    SELECT * FROM validated WHERE valid AND kind = 'linear' AND CAST(json_extract(metadata, '$.numFeatures') AS BIGINT) = 10
    QUALIFY row_number() OVER (PARTITION BY scheme_id, saved_at ORDER BY model_id DESC) = 1
)
SELECT p.point_id, m.model_id, m.saved_at,
       list_sum(list_transform(range(10), lambda i: m.weights[i + 1] * p.features[i + 1])) + m.intercept AS prediction, p.label
FROM usable p ASOF JOIN models m ON p.scheme_id = m.scheme_id AND p.as_of >= m.saved_at
