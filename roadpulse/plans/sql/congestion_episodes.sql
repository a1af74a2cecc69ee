WITH
-- @include events
, congested AS (
  SELECT *, window_start - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY road_id ORDER BY window_start) AS episode
  FROM road_windows WHERE status = 'congested'
)
SELECT road_id, min(window_start) AS started_at, max(updated_at) AS ended_at, count(*) AS windows,
       min(avg_speed) AS lowest_speed, CAST(sum(vehicle_count) AS BIGINT) AS vehicles
FROM congested GROUP BY road_id, episode
