WITH s AS (SELECT CASE WHEN speed_kmph IS NULL OR isnan(speed_kmph) THEN 0.0 ELSE speed_kmph END AS v FROM vehicle_obs)
, buckets(bucket, pos) AS (VALUES ('0-20', 0), ('21-40', 1), ('41-60', 2), ('61-80', 3), ('81+', 4))
, counted AS (
  SELECT CASE WHEN v <= 20 THEN '0-20' WHEN v <= 40 THEN '21-40' WHEN v <= 60 THEN '41-60'
              WHEN v <= 80 THEN '61-80' ELSE '81+' END AS bucket, count(*) AS n
  FROM s GROUP BY 1
)
SELECT buckets.bucket, coalesce(n, 0) AS observations FROM buckets LEFT JOIN counted USING (bucket)
