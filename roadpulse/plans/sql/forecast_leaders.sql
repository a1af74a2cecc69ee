WITH
-- @include observations
, -- @include forecast
, t AS (SELECT * FROM fc WHERE h = 30)
, d AS (SELECT 'delay' AS board, CAST(row_number() OVER (ORDER BY delay DESC, road_id) AS INTEGER) AS rank, road_id, delay AS value FROM t)
, ph AS (SELECT 'p_high' AS board, CAST(row_number() OVER (ORDER BY probability DESC, road_id) AS INTEGER) AS rank, road_id, probability AS value FROM t)
, pl AS (SELECT 'p_low' AS board, CAST(row_number() OVER (ORDER BY probability, road_id) AS INTEGER) AS rank, road_id, probability AS value FROM t)
SELECT * FROM d WHERE rank <= 15 UNION ALL SELECT * FROM ph WHERE rank <= 10 UNION ALL SELECT * FROM pl WHERE rank <= 10
