WITH
-- @include events
SELECT road_id, window_start FROM road_windows
WHERE window_start = (SELECT max(window_start) FROM road_windows) AND status = 'congested'
  AND updated_at >= TIMESTAMP '2024-05-01 00:00:00' - INTERVAL 30 HOUR
