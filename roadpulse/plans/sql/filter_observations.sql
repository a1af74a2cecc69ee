WITH
-- @include silver
SELECT obs_id, vehicle_id, vehicle_type, district, speed_kmph FROM silver
