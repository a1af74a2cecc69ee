WITH
-- @include observations
, -- @include forecast
, b AS (
  SELECT h, road_id, CASE WHEN probability * 100 < 20 THEN '0-20' WHEN probability * 100 < 40 THEN '20-40'
                          WHEN probability * 100 < 60 THEN '40-60' WHEN probability * 100 < 80 THEN '60-80' ELSE '80-100' END AS bin
  FROM fc
), frame AS (SELECT DISTINCT h, x.bin FROM fc, (VALUES ('0-20'), ('20-40'), ('40-60'), ('60-80'), ('80-100')) x(bin))
, g AS (SELECT h, bin, count(*) AS roads, list_sort(list(road_id))[1:5] AS examples FROM b GROUP BY h, bin)
SELECT CAST(frame.h AS INTEGER) AS horizon, frame.bin, coalesce(g.roads, 0) AS roads,
       coalesce(g.examples, CAST([] AS VARCHAR[])) AS examples
FROM frame LEFT JOIN g ON frame.h = g.h AND frame.bin = g.bin
