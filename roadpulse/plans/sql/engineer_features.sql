WITH
-- @include unified
, f AS (
  SELECT obs_id, greatest(0.0, coalesce(speed_kmph, 0.0)) AS speed, coalesce(temp_used, 30.0) AS temp,
         coalesce(humidity_used, 70.0) AS humidity, CAST(coalesce(accident_severity, 0) AS DOUBLE) AS severity,
         coalesce(accident_km, 0.0) AS km
  FROM unified
)
SELECT obs_id, speed, temp, humidity, severity, km, speed * speed AS speed_sq, 1.0 / (speed + 1) AS speed_inv,
       (temp / 40) * (humidity / 100) AS heat_humidity, severity * km AS accident_load,
       CASE WHEN speed < 20 THEN 1 ELSE 0 END AS low_speed_flag, CASE WHEN speed < 10 THEN 1 ELSE 0 END AS very_low_speed_flag
FROM f
