WITH
-- @include silver
SELECT * FROM silver
