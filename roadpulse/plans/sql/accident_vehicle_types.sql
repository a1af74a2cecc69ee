WITH v AS (SELECT unnest(vehicles_involved) AS v FROM accident_reports WHERE vehicles_involved IS NOT NULL)
SELECT coalesce(v.vehicle_type, 'Unknown') AS vehicle_type, count(*) AS vehicles FROM v GROUP BY 1
