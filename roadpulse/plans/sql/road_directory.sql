WITH
-- @include observations
SELECT row_number() OVER (ORDER BY district, road_name, road_id) AS position, road_id, road_name, district FROM roads
