WITH
-- @include observations
SELECT (SELECT count(*) FROM roads) AS roads,
       (SELECT floor((CAST(sum(CAST(avg_speed AS DECIMAL(38, 2))) AS DOUBLE) / count(avg_speed)) * 100 + 0.5) / 100 FROM roads) AS avg_speed,
       (SELECT count(*) FROM roads WHERE status = 'congested') AS congested_roads,
       (SELECT coalesce(sum(vehicle_count), 0) FROM roads) AS vehicles,
       (SELECT count(*) FROM obs) AS observations,
       (SELECT count(*) FROM obs WHERE has_speeding_alert) AS speeding_alerts,
       (SELECT count(*) FROM obs WHERE has_low_fuel_alert) AS low_fuel_alerts
