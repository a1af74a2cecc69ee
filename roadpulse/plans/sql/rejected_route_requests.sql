WITH
-- @include observations
, aliases AS (
  SELECT lower(trim(CASE WHEN coalesce(road_id, '') <> '' THEN road_id ELSE location_key END)) AS alias, 1 AS priority, road_id FROM roads
  UNION ALL SELECT lower(trim(road_name)), 2, road_id FROM roads
), ends AS (
  SELECT request_id, 'from' AS e, from_road AS q FROM trip_requests UNION ALL SELECT request_id, 'to', to_road FROM trip_requests
), m AS (
  SELECT ends.request_id, ends.e, a.road_id FROM ends JOIN aliases a ON lower(trim(ends.q)) = a.alias AND coalesce(a.alias, '') <> ''
  QUALIFY row_number() OVER (PARTITION BY ends.request_id, ends.e ORDER BY a.priority, a.road_id) = 1
), p AS (
  SELECT t.request_id, f.road_id AS from_id, o.road_id AS to_id FROM trip_requests t
  LEFT JOIN m f ON f.request_id = t.request_id AND f.e = 'from' LEFT JOIN m o ON o.request_id = t.request_id AND o.e = 'to'
)
SELECT request_id, CASE WHEN from_id IS NULL THEN 'unknown_from' WHEN to_id IS NULL THEN 'unknown_to' ELSE 'equal_ends' END AS reason
FROM p WHERE from_id IS NULL OR to_id IS NULL OR from_id = to_id
