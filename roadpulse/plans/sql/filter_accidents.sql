SELECT report_id, road_name, district, accident_severity, accident_time,
       (SELECT count(*) FROM accident_reports) AS matches
FROM accident_reports ORDER BY report_id LIMIT 100
