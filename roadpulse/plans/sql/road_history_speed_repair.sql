WITH found AS (
  SELECT *, CASE WHEN json_valid(payload) AND json_type(payload, '$.avg_speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                 THEN CAST(json_extract(payload, '$.avg_speed') AS DOUBLE) END AS real_speed
  FROM road_history
)
SELECT * EXCLUDE (real_speed) REPLACE (CASE WHEN speed_kmph = 0 THEN coalesce(real_speed, 0) ELSE speed_kmph END AS speed_kmph),
       coalesce(speed_kmph = 0 AND real_speed <> 0, false) AS repaired
FROM found
