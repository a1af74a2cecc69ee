WITH
-- @include live
SELECT *, (SELECT count(*) FROM scored WHERE location_key <> '') AS total_events FROM live_state
