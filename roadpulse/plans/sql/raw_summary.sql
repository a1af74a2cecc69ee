SELECT count(*) AS total, count(*) AS active,
       floor(avg(CASE WHEN speed_kmph IS NULL OR isnan(speed_kmph) THEN 0.0 ELSE speed_kmph END) * 10 + 0.5) / 10 AS avg_speed,
       count(*) FILTER (WHERE (CASE WHEN speed_kmph IS NULL OR isnan(speed_kmph) THEN 0.0 ELSE speed_kmph END) > 80
                           OR coalesce(fuel_level_percentage, 100) < 20) AS flagged,
       count(*) FILTER (WHERE traffic_status.congestion_level = 'High') AS high_congestion
FROM vehicle_obs
