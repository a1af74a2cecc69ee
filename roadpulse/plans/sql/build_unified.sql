WITH
-- @include unified
, flagged AS (
  SELECT obs_id FROM clean
  WHERE speed_kmph IS NULL OR isnan(speed_kmph) OR speed_kmph < 0 OR speed_kmph > 180 OR event_time IS NULL
     OR coalesce(eta_time < event_time, false) OR coalesce(reported_delay < 0, false)
     OR coalesce(trim(reported_level) <> '' AND reported_level <>
                 (CASE WHEN speed_kmph < 20 THEN 'High' WHEN speed_kmph < 40 THEN 'Moderate' ELSE 'Low' END), false)
)
SELECT obs_id, vehicle_id, event_time, speed_kmph, latitude, longitude, street, district, location_key, weather_used,
       temp_used, humidity_used, report_id, accident_severity, accident_km, accident_vehicles,
       CASE WHEN accident_severity > 0 THEN 'exact' ELSE 'none' END AS match_level,
       congestion_level, congestion_flag, status, risk_score, delay_minutes, travel_minutes, eta_minutes
FROM unified WHERE obs_id NOT IN (SELECT obs_id FROM flagged)
