WITH
-- @include events
SELECT count(*) AS received, count(*) FILTER (WHERE valid) AS accepted, count(*) FILTER (WHERE NOT valid) AS invalid,
       (SELECT count(*) FROM road_windows) AS aggregates
FROM events
