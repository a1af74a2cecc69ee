WITH
-- @include observations
, -- @include forecast
SELECT road_id, CAST(h AS INTEGER) AS horizon, confidence,
       CASE WHEN p >= th THEN 'very_high' WHEN p >= tc THEN 'high' WHEN p >= tm THEN 'medium'
            WHEN p >= greatest(0.05, 0.75 * tm) THEN 'low' ELSE 'very_low' END AS severity,
       advice,
       CASE WHEN least(greatest((45.0 - avg_speed) / 45.0, 0.0), 1.0) + rf > 1 THEN 'slow_and_risky'
            WHEN w > 0.5 THEN 'weather' ELSE 'stable' END AS reason,
       floor(least(greatest((45.0 - avg_speed) / 45.0, 0.0), 1.0) * 1000 + 0.5) / 1000 AS speed_impact,
       floor(rf * 1000 + 0.5) / 1000 AS risk_impact,
       floor(w * 1000 + 0.5) / 1000 AS weather_impact
FROM fx
