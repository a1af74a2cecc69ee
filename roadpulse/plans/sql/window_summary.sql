WITH
-- @include events
, per AS (
  SELECT window_start, count(*) AS active_roads, floor(CAST(avg(CAST(avg_speed AS DECIMAL(38, 1))) AS DOUBLE) * 10 + 0.5) / 10 AS avg_speed,
         CAST(sum(vehicle_count) AS BIGINT) AS total_vehicles, count(*) FILTER (WHERE status = 'congested') AS congested_roads
  FROM road_windows GROUP BY window_start
)
SELECT *, CAST(sum(total_vehicles) OVER (ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_vehicles
FROM per
