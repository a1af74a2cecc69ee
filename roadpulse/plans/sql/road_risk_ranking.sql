WITH
-- @include observations
, snap AS (
  SELECT trim(CASE WHEN coalesce(road_name, '') <> '' THEN road_name ELSE coalesce(road_id, '') END) AS name,
         arg_min(district, road_id) AS district, (CAST(sum(CAST(avg_speed AS DECIMAL(38, 2))) AS DOUBLE) / count(avg_speed)) AS snap_speed, count(*) AS snap_rows,
         (CAST(sum(CAST(estimated_delay AS DECIMAL(38, 1))) AS DOUBLE) / count(estimated_delay)) AS snap_delay, (CAST(sum(CAST(risk_score AS DECIMAL(38, 2))) AS DOUBLE) / count(risk_score)) AS snap_risk
  FROM roads GROUP BY 1
), counters AS (
  SELECT trim(CASE WHEN road_name <> '' THEN road_name ELSE coalesce(road_id, '') END) AS name,
         count(*) AS observations, count(*) FILTER (WHERE congestion_level = 'High') AS high,
         sum(estimated_delay) AS delay_sum, sum(risk_score) AS risk_sum,
         count(*) FILTER (WHERE has_speeding_alert) AS speeding
  FROM obs GROUP BY 1
), joined AS (
  SELECT coalesce(s.name, c.name) AS name, s.district, s.snap_speed, s.snap_delay, s.snap_risk,
         greatest(1, coalesce(c.observations, s.snap_rows)) AS n,
         coalesce(c.high, 0) AS high, coalesce(c.speeding, 0) AS speeding,
         coalesce(c.delay_sum, 0) AS delay_sum, coalesce(c.risk_sum, 0) AS risk_sum
  FROM snap s FULL OUTER JOIN counters c ON s.name = c.name
), scored AS (
  SELECT name, coalesce(district, 'Unknown') AS district,
         coalesce(floor(snap_speed * 100 + 0.5) / 100, 0.0) AS avg_speed,
         floor(100.0 * high / n * 10 + 0.5) / 10 AS high_pct,
         floor(100.0 * speeding / n * 10 + 0.5) / 10 AS speeding_rate,
         CASE WHEN floor(delay_sum / n * 100 + 0.5) / 100 = 0 THEN coalesce(floor(snap_delay * 100 + 0.5) / 100, 0.0)
              ELSE floor(delay_sum / n * 100 + 0.5) / 100 END AS avg_delay,
         CASE WHEN floor(risk_sum / n * 100 + 0.5) / 100 = 0 THEN coalesce(floor(snap_risk * 100 + 0.5) / 100, 0.0)
              ELSE floor(risk_sum / n * 100 + 0.5) / 100 END AS avg_risk
  FROM joined
), composite AS (
  SELECT *, least(greatest(0.35 * high_pct + 0.25 * least(4 * avg_delay, 40) + 0.30 * avg_risk + 0.10 * speeding_rate, 0), 100) AS c
  FROM scored
)
SELECT CAST(row_number() OVER (ORDER BY floor(c * 100 + 0.5) / 100 DESC, name) AS INTEGER) AS rank,
       name, district, avg_speed, high_pct, speeding_rate, avg_delay, avg_risk,
       floor(c * 100 + 0.5) / 100 AS score,
       CASE WHEN c >= 55 THEN 'high' WHEN c >= 30 THEN 'medium' ELSE 'low' END AS band
FROM composite
ORDER BY rank LIMIT 30
