WITH
-- @include observations
SELECT road_id, road_name, district, avg_speed, vehicle_count, risk_score FROM roads WHERE status = 'congested'
