WITH
-- @include observations
SELECT count(*) AS "rows",
       coalesce(sum(passenger_count), 0) AS passengers,
       count(*) FILTER (WHERE has_speeding_alert) AS speeding_alerts,
       count(*) FILTER (WHERE has_low_fuel_alert) AS low_fuel_alerts,
       floor((CAST(sum(CAST(avg_speed AS DECIMAL(38, 2))) AS DOUBLE) / count(avg_speed)) * 100 + 0.5) / 100 AS avg_speed,
       floor((CAST(sum(CAST(fuel_level AS DECIMAL(38, 1))) FILTER (WHERE fuel_level > 0) AS DOUBLE) / count(fuel_level) FILTER (WHERE fuel_level > 0)) * 10 + 0.5) / 10 AS avg_fuel,
       count(DISTINCT road_id) AS roads,
       count(DISTINCT road_name) FILTER (WHERE road_name <> '') AS streets,
       count(DISTINCT district) FILTER (WHERE district <> '') AS districts
FROM obs
