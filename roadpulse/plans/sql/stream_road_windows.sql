WITH
-- @include events
SELECT road_id, window_start, updated_at, avg_speed, max_speed, min_speed, CAST(vehicle_count AS BIGINT) AS vehicle_count,
       avg_vehicle_count, event_count, status, lat, lng
FROM road_windows
