WITH
-- @include silver
SELECT CASE WHEN speed_kmph < 20 AND NOT isnan(speed_kmph) THEN '0-20'
            WHEN speed_kmph < 40 AND NOT isnan(speed_kmph) THEN '20-40'
            WHEN speed_kmph < 60 AND NOT isnan(speed_kmph) THEN '40-60'
            WHEN speed_kmph < 80 AND NOT isnan(speed_kmph) THEN '60-80' ELSE '80+' END AS speed_bin,
       count(*) AS observations
FROM silver GROUP BY 1
