WITH
-- @include unified
SELECT count(*) AS "rows",
       count(*) FILTER (WHERE speed_kmph IS NULL) AS null_speed,
       count(*) FILTER (WHERE speed_kmph IS NOT NULL AND congestion_level IS DISTINCT FROM
                        (CASE WHEN speed_kmph < 20 THEN 'High' WHEN speed_kmph < 40 THEN 'Moderate' ELSE 'Low' END)) AS level_mismatch,
       count(*) FILTER (WHERE delay_minutes IS NULL OR delay_minutes < 0) AS bad_delay,
       count(*) FILTER (WHERE travel_minutes IS NULL OR travel_minutes < 0) AS bad_travel,
       count(*) FILTER (WHERE travel_minutes < delay_minutes) AS travel_below_delay,
       count(*) FILTER (WHERE speed_kmph IS NULL OR (speed_kmph IS NOT NULL AND congestion_level IS DISTINCT FROM
                        (CASE WHEN speed_kmph < 20 THEN 'High' WHEN speed_kmph < 40 THEN 'Moderate' ELSE 'Low' END))
                        OR delay_minutes IS NULL OR delay_minutes < 0 OR travel_minutes IS NULL OR travel_minutes < 0
                        OR travel_minutes < delay_minutes) = 0 AS passed
FROM unified
