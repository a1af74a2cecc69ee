WITH
-- @include silver
SELECT count(vehicle_id) AS vehicle_rows,
       avg(speed_kmph) FILTER (WHERE NOT isnan(speed_kmph)) AS avg_speed,
       count(DISTINCT vehicle_id) FILTER (WHERE event_ts >= TIMESTAMP '2024-04-30 00:00:00') AS recent_vehicles,
       count(*) FILTER (WHERE has_speeding_alert) AS speeding_alerts,
       count(*) FILTER (WHERE has_fuel_alert) AS fuel_alerts
FROM silver
