WITH
-- @include observations
, -- @include forecast
, s AS (
  SELECT road_id, h, predicted_status,
    0.55 * probability + 0.30 * delay / greatest(1.0, max(delay) OVER (PARTITION BY h))
      + 0.15 * risk_score / greatest(1.0, max(risk_score) OVER (PARTITION BY h)) AS score
  FROM fc
)
SELECT road_id, CAST(h AS INTEGER) AS horizon, score,
       CASE WHEN score >= 0.78 THEN 'critical' WHEN score >= 0.58 THEN 'danger' WHEN score >= 0.38 THEN 'medium'
            WHEN predicted_status = 'congested' THEN 'medium' ELSE 'safe' END AS grade
FROM s
