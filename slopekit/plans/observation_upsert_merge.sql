-- Latest delivery per obs_id (greatest ingested_at, then record_id), as delivered.
SELECT obs_id, record_id, scheme_id, label, feature, weight, observed_at, ingested_at
FROM risk_observations
QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY ingested_at DESC, record_id DESC) = 1
