WITH
-- @include observations
, -- @include forecast
, t AS (SELECT * FROM fx WHERE h = 10 AND probability >= greatest(tm, tc - 0.03))
SELECT CAST(row_number() OVER (ORDER BY probability DESC, road_id) AS INTEGER) AS rank, road_id, probability, delay, advice
FROM t ORDER BY rank LIMIT 8
