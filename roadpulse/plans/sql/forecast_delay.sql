WITH
-- @include observations
, -- @include forecast
SELECT road_id, CAST(h AS INTEGER) AS horizon, delay, floor(0.78 * delay * 10 + 0.5) / 10 AS delay_low,
       floor((1.28 * delay + 1) * 10 + 0.5) / 10 AS delay_high
FROM fc
