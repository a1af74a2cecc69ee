WITH
-- @include observations
SELECT row_number() OVER (ORDER BY avg_speed, road_id) AS rank, road_id, CAST(avg_speed AS DOUBLE) AS value FROM roads
