SELECT count(*) AS accidents,
       floor(coalesce(sum(coalesce(congestion_km, 0.0)), 0.0) * 100 + 0.5) / 100 AS total_km,
       floor(CASE WHEN count(*) > 0 THEN sum(coalesce(congestion_km, 0.0)) / count(*) ELSE 0.0 END * 100 + 0.5) / 100 AS avg_km,
       floor(avg(accident_severity) * 10 + 0.5) / 10 AS avg_severity,
       count(*) FILTER (WHERE accident_severity >= 4) AS severe
FROM accident_reports
