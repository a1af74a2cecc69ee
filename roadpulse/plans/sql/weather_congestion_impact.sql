WITH
-- @include unified
SELECT lower(trim(coalesce(weather_used, 'Unknown'))) AS condition, count(*) AS observations,
       avg(CAST(congestion_flag AS DOUBLE)) AS congestion_rate, avg(speed_kmph) AS avg_speed, avg(delay_minutes) AS avg_delay
FROM unified GROUP BY 1
