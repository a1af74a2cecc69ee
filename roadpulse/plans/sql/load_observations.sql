WITH
-- @include observations
SELECT obs_id, road_id, location_key, road_name, district, lat, lng, avg_speed, vehicle_count,
       vehicle_id, vehicle_type, fuel_level, status, congestion_level, estimated_delay, risk_score,
       weather_condition, has_speeding_alert, has_low_fuel_alert, event_time
FROM obs
