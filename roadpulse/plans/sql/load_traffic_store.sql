WITH
-- @include observations
SELECT 'observations' AS table_name, count(*) AS row_count, count(*) AS observations FROM obs
UNION ALL SELECT 'roads', count(*), NULL FROM roads
UNION ALL SELECT 'road_counters', count(DISTINCT CASE WHEN road_name <> '' THEN road_name ELSE road_id END), count(*) FROM obs
UNION ALL SELECT 'manifest', count(DISTINCT source_file), count(*) FROM vehicle_obs
