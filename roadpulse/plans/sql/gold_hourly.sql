WITH
-- @include silver
SELECT event_hour, count(*) AS observations,
       avg(speed_kmph) FILTER (WHERE NOT isnan(speed_kmph)) AS avg_speed
FROM silver GROUP BY event_hour
