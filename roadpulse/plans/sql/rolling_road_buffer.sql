WITH
-- @include events
, e AS (
  SELECT DISTINCT road_id, updated_at, avg_speed, CAST(vehicle_count AS BIGINT) AS vehicle_count, status FROM road_windows
  WHERE updated_at BETWEEN TIMESTAMP '2024-05-01 00:00:00' - INTERVAL 150 HOUR AND TIMESTAMP '2024-05-01 00:00:00'
)
SELECT road_id, CAST(count(*) AS INTEGER) AS entry_count,
       list({'updated_at': updated_at, 'avg_speed': avg_speed, 'vehicle_count': vehicle_count, 'status': status}
            ORDER BY updated_at, avg_speed, vehicle_count, status) AS entries
FROM e GROUP BY road_id
