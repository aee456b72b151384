-- Every usable delivery: finite label, exactly ten non-null finite features.
SELECT record_id, label, features
FROM risk_points
WHERE label IS NOT NULL AND isfinite(label) AND features IS NOT NULL AND len(features) = 10
  AND len(list_filter(features, lambda x: x IS NULL OR NOT isfinite(x))) = 0
