-- Shared definitions: decoded broker events (events), valid events (valid_events)
-- and hourly road windows (road_windows).
ev_raw AS (
  SELECT kafka_partition, kafka_offset, payload, received_at,
         CASE WHEN json_valid(payload) THEN payload END AS j
  FROM road_events
),
ev_typed AS (
  SELECT *,
    coalesce(json_type(j) = 'OBJECT', false) AS is_obj,
    CASE WHEN json_type(j, '$.road_id') = 'VARCHAR' THEN json_extract_string(j, '$.road_id') END AS rid,
    CASE WHEN json_type(j, '$.speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(j, '$.speed') AS DOUBLE)
         WHEN json_type(j, '$.speed') = 'VARCHAR' THEN try_cast(trim(json_extract_string(j, '$.speed')) AS DOUBLE) END AS sp,
    CASE WHEN json_type(j, '$.vehicle_count') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(j, '$.vehicle_count') AS DOUBLE) END AS cnt,
    CASE WHEN json_type(j, '$.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(j, '$.lat') AS DOUBLE) END AS la,
    CASE WHEN json_type(j, '$.lng') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(j, '$.lng') AS DOUBLE) END AS ln,
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR'
          AND regexp_full_match(json_extract_string(j, '$.timestamp'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?')
         THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(json_extract_string(j, '$.timestamp'), '(Z|[+-]\d{2}:\d{2})$')
                                            THEN json_extract_string(j, '$.timestamp')
                                            ELSE json_extract_string(j, '$.timestamp') || '+00:00' END AS TIMESTAMPTZ)) END AS ts
  FROM ev_raw
),
events AS (
  SELECT kafka_partition, kafka_offset, payload, received_at, v AS valid,
         CASE WHEN v THEN rid END AS road_id, CASE WHEN v THEN sp END AS speed,
         CASE WHEN v THEN CAST(cnt AS INTEGER) END AS vehicle_count, CASE WHEN v THEN la END AS lat,
         CASE WHEN v THEN ln END AS lng, CASE WHEN v THEN ts END AS event_time
  FROM (SELECT *, coalesce(is_obj AND length(rid) BETWEEN 1 AND 50 AND sp BETWEEN 0 AND 200 AND cnt = floor(cnt)
                           AND cnt BETWEEN 0 AND 10000 AND la BETWEEN -90 AND 90 AND ln BETWEEN -180 AND 180
                           AND ts IS NOT NULL, false) AS v FROM ev_typed)
),
valid_events AS (SELECT * FROM events WHERE valid),
road_windows AS (
  SELECT road_id, time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
         time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS updated_at,
         floor(avg(speed) * 10 + 0.5) / 10 AS avg_speed, floor(max(speed) * 10 + 0.5) / 10 AS max_speed,
         floor(min(speed) * 10 + 0.5) / 10 AS min_speed, sum(vehicle_count) AS vehicle_count,
         floor(avg(vehicle_count) * 10 + 0.5) / 10 AS avg_vehicle_count, count(*) AS event_count,
         CASE WHEN avg(speed) < 20 AND avg(vehicle_count) > 50 THEN 'congested' WHEN avg(speed) < 40 THEN 'slow' ELSE 'normal' END AS status,
         floor(avg(lat) * 1000000 + 0.5) / 1000000 AS lat, floor(avg(lng) * 1000000 + 0.5) / 1000000 AS lng
  FROM valid_events GROUP BY road_id, time_bucket(INTERVAL 1 HOUR, event_time)
)
