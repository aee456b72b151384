-- Full-batch gradient descent as a recursive query on G = X'X/n and b = X'y/n:
-- w_t = w_{t-1} - (step/sqrt(t)) (G w_{t-1} - b) from w_0 = 0, at most 30 steps, stopping from
-- t = 2 once |w_t - w_{t-1}| < 0.001 max(|w_t|, 1).
-- Per scheme: held-out error of the saved linear model in force and of a refit on the training points.
WITH RECURSIVE cur AS (
    SELECT * FROM risk_points
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY updated_at DESC, record_id DESC) = 1
), usable AS (
    SELECT * FROM cur
    WHERE label IS NOT NULL AND isfinite(label) AND features IS NOT NULL AND len(features) = 10
      AND len(list_filter(features, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), split AS (SELECT *, ('0x' || substr(md5('42:' || CAST(point_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.1 AS is_test FROM usable), meta AS (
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
), in_force AS (
    SELECT * FROM validated
    WHERE valid AND kind = 'linear' AND CAST(json_extract(metadata, '$.numFeatures') AS BIGINT) = 10
    QUALIFY row_number() OVER (PARTITION BY scheme_id ORDER BY saved_at DESC, model_id DESC) = 1
),
rows AS (SELECT scheme_id AS g, features AS x, label AS y FROM split WHERE NOT is_test), cells AS (
    SELECT g, i, j, sum(x[i + 1] * x[j + 1]) AS s
    FROM rows, range(10) ti(i), range(10) tj(j) GROUP BY g, i, j
), rowsum AS (
    SELECT g, i, list(s ORDER BY j) AS r FROM cells GROUP BY g, i
), xy AS (
    SELECT g, i, sum(x[i + 1] * y) AS s FROM rows, range(10) ti(i) GROUP BY g, i
), mom AS (
    SELECT n.g, n.n,
           (SELECT list(list_transform(r.r, lambda v: v / n.n) ORDER BY r.i) FROM rowsum r WHERE r.g = n.g) AS gm,
           (SELECT list(q.s / n.n ORDER BY q.i) FROM xy q WHERE q.g = n.g) AS bm,
           n.syy / n.n AS c
    FROM (SELECT g, count(*) AS n, sum(y * y) AS syy FROM rows GROUP BY g) n
), gd AS (
    SELECT g, 0 AS t, list_transform(range(10), lambda i: 0.0::DOUBLE) AS w, NULL::DOUBLE AS step_norm, false AS done
    FROM mom
    UNION ALL
    SELECT g, t, nw, sqrt(list_sum(list_transform(range(10), lambda i: (nw[i + 1] - w[i + 1]) * (nw[i + 1] - w[i + 1])))),
           t >= 2 AND sqrt(list_sum(list_transform(range(10), lambda i: (nw[i + 1] - w[i + 1]) * (nw[i + 1] - w[i + 1]))))
                      < 0.001 * greatest(sqrt(list_sum(list_transform(nw, lambda v: v * v))), 1.0)
    FROM (
        SELECT s.g, s.t + 1 AS t, s.w,
               list_transform(range(10), lambda i: s.w[i + 1] - (0.85 / sqrt(s.t + 1)) *
                   (list_sum(list_transform(range(10), lambda j: m.gm[i + 1][j + 1] * s.w[j + 1])) - m.bm[i + 1])) AS nw
        FROM gd s JOIN mom m ON s.g = m.g
        WHERE s.t < 30 AND NOT s.done
    )
), last AS (
    SELECT g, t AS iterations, w AS weights FROM gd QUALIFY row_number() OVER (PARTITION BY g ORDER BY t DESC) = 1
)
SELECT t.scheme_id, f.model_id, count(*) AS n_test,
       avg((list_sum(list_transform(range(10), lambda i: f.weights[i + 1] * t.features[i + 1])) + f.intercept - t.label) * (list_sum(list_transform(range(10), lambda i: f.weights[i + 1] * t.features[i + 1])) + f.intercept - t.label)) AS mse_saved,
       avg((list_sum(list_transform(range(10), lambda i: l.weights[i + 1] * t.features[i + 1])) - t.label) * (list_sum(list_transform(range(10), lambda i: l.weights[i + 1] * t.features[i + 1])) - t.label)) AS mse_refit,
       CASE WHEN mse_refit < mse_saved THEN 'refit' ELSE 'saved' END AS better
FROM split t JOIN in_force f ON t.scheme_id = f.scheme_id JOIN last l ON l.g = t.scheme_id
WHERE t.is_test GROUP BY t.scheme_id, f.model_id
