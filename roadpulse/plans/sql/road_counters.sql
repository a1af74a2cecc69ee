WITH
-- @include observations
SELECT CASE WHEN road_name <> '' THEN road_name ELSE coalesce(road_id, '') END AS name,
       count(*) AS observations,
       count(*) FILTER (WHERE congestion_level = 'High') AS high,
       CAST(sum(CAST(estimated_delay AS DECIMAL(38, 1))) AS DOUBLE) AS delay_sum,
       CAST(sum(CAST(risk_score AS DECIMAL(38, 2))) AS DOUBLE) AS risk_sum,
       count(*) FILTER (WHERE has_speeding_alert) AS speeding
FROM obs GROUP BY 1
