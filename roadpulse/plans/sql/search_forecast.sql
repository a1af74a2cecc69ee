WITH
-- @include observations
, -- @include forecast

, t AS (SELECT * FROM fx WHERE h = 30)
SELECT CAST(row_number() OVER (ORDER BY probability DESC, road_id) AS INTEGER) AS rank, road_id, probability,
       predicted_status, confidence, delay, risk_score
FROM t ORDER BY rank LIMIT 200
