-- Full-batch gradient descent as a recursive query on G = X'X/n and b = X'y/n:
-- w_t = w_{t-1} - (step/sqrt(t)) (G w_{t-1} - b) from w_0 = 0, at most 30 steps, stopping from
-- t = 2 once |w_t - w_{t-1}| < 0.001 max(|w_t|, 1).
-- Then a non-decreasing calibration of label on the training scores (max-min formula),
-- applied to test scores by clamped interpolation.
WITH RECURSIVE cur AS (
    SELECT * FROM risk_points
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY updated_at DESC, record_id DESC) = 1
), usable AS (
    SELECT * FROM cur
    WHERE label IS NOT NULL AND isfinite(label) AND features IS NOT NULL AND len(features) = 10
      AND len(list_filter(features, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), split AS (SELECT *, ('0x' || substr(md5('42:' || CAST(point_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.1 AS is_test FROM usable),
rows AS (SELECT 0 AS g, features AS x, label AS y FROM split WHERE NOT is_test), cells AS (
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
),
scored_all AS (SELECT s.is_test, s.label AS y, list_sum(list_transform(range(10), lambda i: l.weights[i + 1] * s.features[i + 1])) AS x, 1.0 AS w, 0 AS g FROM split s, last l),
cal_train AS (SELECT * FROM scored_all WHERE NOT is_test), cal_test AS (SELECT * FROM scored_all WHERE is_test), c_stats AS (
    SELECT g, x, sum(w) AS sw, sum(w * (1) * y) AS swy FROM cal_train GROUP BY g, x HAVING sum(w) > 0
), c_cum AS (
    SELECT g, x, sw, swy, row_number() OVER (PARTITION BY g ORDER BY x) AS i,
           sum(sw) OVER (PARTITION BY g ORDER BY x) AS cw, sum(swy) OVER (PARTITION BY g ORDER BY x) AS cs
    FROM c_stats
), c_pairs AS (
    SELECT a.g, a.i AS j, b.i AS k, (b.cs - a.cs + a.swy) / (b.cw - a.cw + a.sw) AS m
    FROM c_cum a JOIN c_cum b ON a.g = b.g AND a.i <= b.i
), c_suffix_min AS (
    SELECT g, j, k AS i, min(m) OVER (PARTITION BY g, j ORDER BY k DESC ROWS UNBOUNDED PRECEDING) AS mn
    FROM c_pairs
), c_fit AS (
    SELECT c.g, c.x AS feature, c.sw AS total_weight, (1) * f.best AS fitted
    FROM c_cum c JOIN (SELECT g, i, max(mn) AS best FROM c_suffix_min GROUP BY g, i) f ON c.g = f.g AND c.i = f.i
), placed AS (
    SELECT t.*, lo.feature AS x1, lo.fitted AS y1, hi.feature AS x2, hi.fitted AS y2
    FROM cal_test t
    ASOF LEFT JOIN c_fit lo ON t.g = lo.g AND t.x >= lo.feature
    ASOF LEFT JOIN c_fit hi ON t.g = hi.g AND t.x <= hi.feature
), predicted AS (
    SELECT *, CASE WHEN x1 IS NULL THEN y2 WHEN x2 IS NULL THEN y1 WHEN x1 = x2 THEN y1
                   ELSE y1 + (y2 - y1) * (x - x1) / (x2 - x1) END AS prediction
    FROM placed
)
SELECT count(*) AS n_test, avg((x - y) * (x - y)) AS mse_linear, avg((prediction - y) * (prediction - y)) AS mse_calibrated
FROM predicted
