WITH
-- @include observations
, -- @include forecast
, hp AS (
  SELECT *,
    CASE WHEN lower(coalesce(weather_condition, '')) LIKE '%rain%' OR lower(coalesce(weather_condition, '')) LIKE '%storm%'
              OR lower(coalesce(weather_condition, '')) LIKE '%drizzle%' THEN 1.0 ELSE 0.0 END AS hw,
    least(greatest(pow(least(greatest(least(greatest((50.0 - avg_speed) / 50.0, 0.0), 1.0) + risk_score / 200.0
        + (CASE WHEN lower(coalesce(weather_condition, '')) LIKE '%rain%' OR lower(coalesce(weather_condition, '')) LIKE '%storm%' THEN 0.15 ELSE 0.0 END),
        0.001), 0.999), 0.55)
      + k * sp + 0.06 * rf
      + 0.05 * (CASE WHEN lower(coalesce(weather_condition, '')) LIKE '%rain%' OR lower(coalesce(weather_condition, '')) LIKE '%storm%'
                      OR lower(coalesce(weather_condition, '')) LIKE '%drizzle%' THEN 1.0 ELSE 0.0 END)
      + b, 0.01), 0.995) AS hp
  FROM fc_in
), hd AS (
  SELECT *,
    floor(least(greatest(h * (0.04 + 0.28 * hp + 0.22 * sp)
       + 0.35 * least(greatest(estimated_delay, 0.0), greatest(5.0, 0.8 * h))
       + 0.12 * h * rf + 0.06 * h * hw
       + h * (CASE WHEN status = 'congested' THEN 0.14 WHEN status = 'slow' THEN 0.06 ELSE 0.0 END), 0.3),
       CASE WHEN status = 'congested' THEN h * 1.25 ELSE h * 0.9 END) * 10 + 0.5) / 10 AS hdelay
  FROM hp
)
SELECT road_id, CAST(h AS INTEGER) AS horizon, hp AS probability, hdelay AS delay,
       floor(0.75 * hdelay * 10 + 0.5) / 10 AS delay_low, floor((1.35 * hdelay + 0.8) * 10 + 0.5) / 10 AS delay_high,
       CASE WHEN hp >= th THEN 'high' WHEN hp >= tm THEN 'medium' ELSE 'low' END AS confidence,
       CASE WHEN avg_speed < 20 THEN 'slow_and_risky' WHEN hw > 0 THEN 'weather' ELSE 'stable' END AS reason,
       least(greatest((35.0 - avg_speed) / 35.0, 0.0), 1.0) AS speed_impact, rf AS risk_impact
FROM hd
