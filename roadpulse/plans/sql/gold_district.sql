WITH
-- @include silver
SELECT district, count(*) AS observations,
       avg(speed_kmph) FILTER (WHERE NOT isnan(speed_kmph)) AS avg_speed,
       count(*) FILTER (WHERE congestion_level = 'High') AS high_congestion
FROM silver GROUP BY district
