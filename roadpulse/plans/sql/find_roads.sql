WITH
-- @include observations
, ends AS (
  SELECT request_id, 'from' AS "end", from_road AS query FROM trip_requests
  UNION ALL SELECT request_id, 'to', to_road FROM trip_requests
), aliases AS (
  SELECT lower(trim(CASE WHEN coalesce(road_id, '') <> '' THEN road_id ELSE location_key END)) AS alias, 1 AS priority, road_id FROM roads
  UNION ALL SELECT lower(trim(road_name)), 2, road_id FROM roads
), m AS (
  SELECT e.request_id, e."end", a.road_id FROM ends e JOIN aliases a
    ON lower(trim(e.query)) = a.alias AND coalesce(a.alias, '') <> ''
  QUALIFY row_number() OVER (PARTITION BY e.request_id, e."end" ORDER BY a.priority, a.road_id) = 1
)
SELECT e.request_id, e."end", e.query, m.road_id FROM ends e LEFT JOIN m USING (request_id, "end")
