WITH
-- @include observations
, d AS (
  SELECT district, count(*) AS roads,
         floor(100.0 * count(*) FILTER (WHERE status = 'congested' OR avg_speed < 20) / count(*) * 10 + 0.5) / 10 AS congested_pct,
         floor((CAST(sum(CAST(estimated_delay AS DECIMAL(38, 1))) AS DOUBLE) / count(estimated_delay)) * 100 + 0.5) / 100 AS avg_delay,
         floor((CAST(sum(CAST(risk_score AS DECIMAL(38, 2))) AS DOUBLE) / count(risk_score)) * 100 + 0.5) / 100 AS avg_risk
  FROM roads GROUP BY district
)
SELECT CAST(row_number() OVER (ORDER BY congested_pct DESC, district) AS INTEGER) AS rank,
       district, roads, congested_pct, avg_delay, avg_risk
FROM d ORDER BY rank LIMIT 20
