WITH
-- @include observations
, d AS (
  SELECT road_id, district, avg_speed, CAST(sum(CAST(avg_speed AS DECIMAL(38, 2))) OVER (PARTITION BY district) AS DOUBLE) / count(avg_speed) OVER (PARTITION BY district) AS m FROM roads
), e AS (
  SELECT road_id, district, floor(avg_speed * 100 + 0.5) / 100 AS avg_speed, m AS district_mean,
         floor(greatest(0.0, m - avg_speed) * 100 + 0.5) / 100 AS deviation
  FROM d
)
SELECT CAST(row_number() OVER (ORDER BY deviation DESC, road_id) AS INTEGER) AS rank,
       road_id, district, avg_speed, district_mean, deviation,
       CASE WHEN deviation >= 15 THEN 'high' ELSE 'medium' END AS level
FROM e WHERE deviation >= 8 ORDER BY rank LIMIT 30
