WITH
-- @include observations
, bands(band, pos) AS (VALUES ('0-20%', 0), ('20-40%', 1), ('40-60%', 2), ('60-80%', 3), ('80-100%', 4))
, counted AS (
  SELECT CASE WHEN fuel_level < 20 THEN '0-20%' WHEN fuel_level < 40 THEN '20-40%' WHEN fuel_level < 60 THEN '40-60%'
              WHEN fuel_level < 80 THEN '60-80%' ELSE '80-100%' END AS band, count(*) AS n
  FROM obs GROUP BY 1
)
SELECT bands.band, coalesce(n, 0) AS observations FROM bands LEFT JOIN counted USING (band)
