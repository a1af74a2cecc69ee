WITH
-- @include silver
SELECT vehicle_type, count(*) AS observations,
       avg(speed_kmph) FILTER (WHERE NOT isnan(speed_kmph)) AS avg_speed,
       avg(passenger_count) AS avg_passengers
FROM silver GROUP BY vehicle_type
