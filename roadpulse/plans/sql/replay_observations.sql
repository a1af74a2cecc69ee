WITH
-- @include observations
SELECT obs_id, CASE WHEN epoch_us(event_time) % 1000000 = 0 THEN strftime(event_time, '%Y-%m-%dT%H:%M:%SZ') ELSE strftime(event_time, '%Y-%m-%dT%H:%M:%S.%fZ') END AS event_time, location_key, road_id, road_name, district,
       lat, lng, avg_speed AS speed_kmph, vehicle_count,
       f.weather_temp_c, humidity_pct, weather_condition, accident_severity, congestion_km
FROM obs JOIN (
  SELECT obs_id AS fid,
         CASE WHEN coalesce(weather_condition.temperature_celsius, 0) <> 0 AND NOT isnan(weather_condition.temperature_celsius) THEN weather_condition.temperature_celsius
              WHEN coalesce(weather_temp_c, 0) <> 0 AND NOT isnan(weather_temp_c) THEN weather_temp_c ELSE 0.0 END AS weather_temp_c
  FROM vehicle_obs) f ON f.fid = obs.obs_id
