WITH
-- @include observations
, -- @include routes
SELECT request_id, road_id, fast_score, safe_score FROM scores
