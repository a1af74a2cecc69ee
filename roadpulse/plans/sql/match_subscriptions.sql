WITH
-- @include events
, ids AS (SELECT DISTINCT road_id FROM valid_events WHERE coalesce(road_id, '') <> '')
SELECT DISTINCT s.client_id, ids.road_id
FROM subscriptions s JOIN ids
  ON s.topic = 'all' OR s.topic = ids.road_id
  OR (starts_with(s.topic, 'region:') AND contains(ids.road_id, substring(s.topic, 8)))
