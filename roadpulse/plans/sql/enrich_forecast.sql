WITH
-- @include observations
, -- @include forecast
SELECT road_id, CAST(h AS INTEGER) AS horizon, probability, coalesce(avg_speed, 0.0) AS avg_speed,
       CAST(coalesce(vehicle_count, 0) AS INTEGER) AS vehicle_count, coalesce(weather_condition, 'Unknown') AS weather_condition,
       coalesce(risk_score, 0.0) AS risk_score
FROM fc
