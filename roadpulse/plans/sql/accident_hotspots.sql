WITH
-- @include unified
, c AS (SELECT location_key, count(*) AS congested FROM clean WHERE speed_kmph < 20 GROUP BY 1)
, a AS (SELECT location_key, count(*) AS accidents, avg(severity) AS mean_severity FROM acc GROUP BY 1)
SELECT row_number() OVER (ORDER BY congested DESC, accidents DESC, location_key) AS rank,
       location_key, congested, accidents, mean_severity
FROM c JOIN a USING (location_key)
