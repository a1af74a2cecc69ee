WITH
-- @include observations
, d AS (
  SELECT district,
         floor(100.0 * count(*) FILTER (WHERE status = 'congested' OR avg_speed < 20) / count(*) * 10 + 0.5) / 10 AS congested_pct,
         floor((CAST(sum(CAST(risk_score AS DECIMAL(38, 2))) AS DOUBLE) / count(risk_score)) * 100 + 0.5) / 100 AS avg_risk
  FROM roads GROUP BY district
), s AS (
  SELECT district,
         CAST(CASE WHEN congested_pct >= 50 THEN 10 WHEN congested_pct >= 25 THEN 30 ELSE 60 END AS INTEGER) AS peak_minutes,
         floor(least(greatest(0.6 * congested_pct + 0.4 * avg_risk, 0), 100) * 10 + 0.5) / 10 AS score
  FROM d
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, district) AS INTEGER) AS rank, district, peak_minutes, score
FROM s ORDER BY rank LIMIT 20
