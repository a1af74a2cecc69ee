WITH
-- @include events
, g AS (
  SELECT road_id, event_time, kafka_partition, kafka_offset,
         (epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY road_id ORDER BY event_time, kafka_partition, kafka_offset))) / 1000000.0 AS gap_seconds
  FROM valid_events
), k AS (SELECT * FROM g WHERE gap_seconds > 0 AND gap_seconds < 60)
SELECT road_id, event_time AS ended_at, gap_seconds FROM k
QUALIFY row_number() OVER (PARTITION BY road_id ORDER BY event_time DESC, kafka_partition DESC, kafka_offset DESC) <= 20
