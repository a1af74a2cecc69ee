WITH
-- @include unified
SELECT accident_severity, count(*) AS "rows", floor((CAST(sum(CAST(delay_minutes AS DECIMAL(38, 1))) AS DOUBLE) / count(delay_minutes)) * 100 + 0.5) / 100 AS avg_delay
FROM unified GROUP BY 1
