WITH
-- @include observations
, -- @include forecast
SELECT road_id, CAST(h AS INTEGER) AS horizon, probability, predicted_status,
       CASE WHEN p >= th THEN 'High' WHEN p >= tm THEN 'Moderate' ELSE 'Low' END AS predicted_level
FROM fc
