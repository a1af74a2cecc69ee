WITH
-- @include unified
SELECT CAST(hour(event_time) AS INTEGER) AS hour, count(*) AS events
FROM unified GROUP BY 1 ORDER BY events DESC, hour LIMIT 1
