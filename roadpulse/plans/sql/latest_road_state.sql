WITH
-- @include observations
SELECT * FROM roads
