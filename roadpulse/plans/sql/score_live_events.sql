WITH
-- @include live
SELECT * FROM scored
