WITH
-- @include events
, cur AS (SELECT road_id, window_start, avg_speed, status FROM road_windows
          QUALIFY row_number() OVER (PARTITION BY road_id ORDER BY window_start DESC) = 1)
, rec AS (SELECT road_id, list(avg_speed ORDER BY updated_at, window_start, avg_speed) AS entries FROM road_windows
          WHERE updated_at BETWEEN TIMESTAMP '2024-05-01 00:00:00' - INTERVAL 150 HOUR AND TIMESTAMP '2024-05-01 00:00:00'
          GROUP BY road_id)
SELECT cur.road_id, cur.window_start AS current_window_start, cur.avg_speed AS current_avg_speed, cur.status AS current_status,
       CAST(len(coalesce(rec.entries, CAST([] AS DOUBLE[]))) AS INTEGER) AS entry_count,
       coalesce(rec.entries, CAST([] AS DOUBLE[])) AS entries
FROM cur LEFT JOIN rec USING (road_id)
