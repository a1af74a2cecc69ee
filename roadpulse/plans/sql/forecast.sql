-- Shared definitions: per road and horizon forecast (fc), over the snapshot.
hz(h, m, tc, b, k) AS (VALUES (10, 1.00, 0.30, 0.01, 0.05), (30, 1.18, 0.27, 0.03, 0.10), (60, 1.35, 0.24, 0.05, 0.16)),
fc_in AS (
  SELECT r.*, hz.h, CAST(hz.m AS DOUBLE) AS m, CAST(hz.tc AS DOUBLE) AS tc,
         CAST(hz.tc AS DOUBLE) + 0.18 AS th, 0.65 * CAST(hz.tc AS DOUBLE) AS tm,
         CAST(hz.b AS DOUBLE) AS b, CAST(hz.k AS DOUBLE) AS k,
         least(greatest((40.0 - avg_speed) / 40.0, 0.0), 1.0) AS q0,
         CASE WHEN lower(coalesce(weather_condition, '')) LIKE '%storm%' OR lower(coalesce(weather_condition, '')) LIKE '%thunder%' THEN 1.0
              WHEN lower(coalesce(weather_condition, '')) LIKE '%rain%' OR lower(coalesce(weather_condition, '')) LIKE '%drizzle%' THEN 0.65
              WHEN lower(coalesce(weather_condition, '')) LIKE '%cloud%' THEN 0.25 ELSE 0.0 END AS w,
         least(greatest((55.0 - avg_speed) / 55.0, 0.0), 1.0) AS sp,
         least(greatest(risk_score / 100.0, 0.0), 1.0) AS rf
  FROM roads r CROSS JOIN hz
),
fc_p AS (
  SELECT *,
    least(greatest(
      least(greatest(pow(least(greatest(q0, 0.001), 0.999), 0.55), 0.01), 0.995) * m
      + ((CASE WHEN status = 'congested' OR avg_speed < 22 THEN 0.24 WHEN status = 'slow' OR avg_speed < 42 THEN 0.12
               WHEN avg_speed < 50 THEN 0.05 ELSE 0.0 END)
         + (CASE WHEN risk_score > 65 THEN 0.10 WHEN risk_score > 45 THEN 0.06 ELSE 0.0 END) + 0.08 * w) * (m - 0.82)
      + k * sp + 0.06 * rf + 0.05 * w + b, 0.01), 0.995) AS p
  FROM fc_in
),
fc AS (
  SELECT *,
    floor(least(greatest(h * (0.04 + 0.28 * p + 0.22 * sp)
       + 0.35 * least(greatest(estimated_delay, 0.0), greatest(5.0, 0.8 * h))
       + 0.12 * h * rf + 0.06 * h * w
       + h * (CASE WHEN status = 'congested' THEN 0.14 WHEN status = 'slow' THEN 0.06 ELSE 0.0 END), 0.3),
       CASE WHEN status = 'congested' THEN h * 1.25 ELSE h * 0.9 END) * 10 + 0.5) / 10 AS delay,
    floor(p * 10000 + 0.5) / 10000 AS probability,
    CASE WHEN p >= tc THEN 'congested' ELSE 'normal' END AS predicted_status
  FROM fc_p
),
fx AS (
  SELECT *,
    CASE WHEN abs(p - 0.5) * 2 >= 0.55 THEN 'high' WHEN abs(p - 0.5) * 2 >= 0.30 THEN 'medium' ELSE 'low' END AS confidence,
    CASE WHEN p >= th OR delay >= 1.15 * h THEN 'avoid' WHEN p >= tc THEN 'reroute' WHEN p >= tm THEN 'watch' ELSE 'stable' END AS advice
  FROM fc
)
