WITH
-- @include observations
, pairs AS (
  SELECT 'vehicle_type' AS dimension, CASE WHEN trim(coalesce(vehicle_type, '')) = '' THEN 'Unknown' ELSE vehicle_type END AS value FROM obs
  UNION ALL SELECT 'congestion_level', CASE WHEN trim(coalesce(congestion_level, '')) = '' THEN 'Low' ELSE congestion_level END FROM obs
  UNION ALL SELECT 'weather', CASE WHEN trim(coalesce(weather_condition, '')) = '' THEN 'Unknown' ELSE weather_condition END FROM obs
  UNION ALL SELECT 'district', CASE WHEN trim(coalesce(district, '')) = '' THEN 'Unknown' ELSE district END FROM obs
  UNION ALL SELECT 'street', CASE WHEN trim(coalesce(road_name, '')) = '' THEN 'Unknown' ELSE road_name END FROM obs
)
SELECT dimension, value, count(*) AS count,
       floor(100.0 * count(*) / (SELECT count(*) FROM obs) * 10 + 0.5) / 10 AS pct
FROM pairs GROUP BY dimension, value
