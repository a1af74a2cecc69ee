WITH
-- @include observations
SELECT road_id, avg_speed, least(greatest((40.0 - avg_speed) / 40.0, 0.0), 1.0) AS probability FROM roads
