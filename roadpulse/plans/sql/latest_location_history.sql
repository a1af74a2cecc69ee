WITH l AS (
  SELECT * FROM road_history WHERE coalesce(location_key, '') <> ''
  QUALIFY row_number() OVER (PARTITION BY location_key ORDER BY event_time DESC NULLS FIRST, id DESC) = 1
), t AS (SELECT * FROM l ORDER BY event_time DESC NULLS LAST, id DESC LIMIT 5000)
SELECT CAST(row_number() OVER (ORDER BY event_time DESC NULLS LAST, id DESC) AS INTEGER) AS position, id, location_key,
       coalesce(road_id, '') AS road_id, coalesce(district, '') AS district, coalesce(road_name, '') AS road_name,
       timezone('UTC', event_time) AS event_time, coalesce(speed_kmph, 0.0) AS speed_kmph,
       CAST(coalesce(vehicle_count, 0) AS INTEGER) AS vehicle_count, coalesce(status, '') AS status,
       coalesce(risk_score, 0.0) AS risk_score
FROM t
