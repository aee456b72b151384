-- Weighted least-squares non-increasing fit by the max-min formula:
-- f(i) = max over j <= i of min over k >= i of the weighted mean of features j..k.
WITH cur AS (
    SELECT * FROM risk_observations
    QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY ingested_at DESC, record_id DESC) = 1
), usable AS (
    SELECT * FROM cur
    WHERE label IS NOT NULL AND isfinite(label) AND feature IS NOT NULL AND isfinite(feature)
      AND weight IS NOT NULL AND isfinite(weight) AND weight >= 0
), rows AS (SELECT 0 AS g, feature AS x, label AS y, weight AS w FROM usable), stats AS (
    SELECT g, x, sum(w) AS sw, sum(w * (-1) * y) AS swy FROM rows GROUP BY g, x HAVING sum(w) > 0
), cum AS (
    SELECT g, x, sw, swy, row_number() OVER (PARTITION BY g ORDER BY x) AS i,
           sum(sw) OVER (PARTITION BY g ORDER BY x) AS cw, sum(swy) OVER (PARTITION BY g ORDER BY x) AS cs
    FROM stats
), pairs AS (
    SELECT a.g, a.i AS j, b.i AS k, (b.cs - a.cs + a.swy) / (b.cw - a.cw + a.sw) AS m
    FROM cum a JOIN cum b ON a.g = b.g AND a.i <= b.i
), suffix_min AS (
    SELECT g, j, k AS i, min(m) OVER (PARTITION BY g, j ORDER BY k DESC ROWS UNBOUNDED PRECEDING) AS mn
    FROM pairs
), fit AS (
    SELECT c.g, c.x AS feature, c.sw AS total_weight, (-1) * f.best AS fitted
    FROM cum c JOIN (SELECT g, i, max(mn) AS best FROM suffix_min GROUP BY g, i) f ON c.g = f.g AND c.i = f.i
)
SELECT feature, total_weight, fitted FROM fit
