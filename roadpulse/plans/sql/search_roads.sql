WITH
-- @include observations
SELECT road_id, road_name, district, avg_speed, status FROM roads
