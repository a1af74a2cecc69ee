WITH
-- @include unified
, -- @include local_accidents
, near AS (
  SELECT a.report_id, c.event_time >= a.accident_time AS after, c.speed_kmph
  FROM accidents a JOIN clean c ON c.location_key = a.location_key AND a.location_key NOT LIKE '%:'
   AND c.event_time >= a.accident_time - INTERVAL 1 HOUR AND c.event_time < a.accident_time + INTERVAL 1 HOUR
)
SELECT a.report_id, accident_time, location_key, severity,
       count(speed_kmph) FILTER (NOT after) AS observations_before, count(speed_kmph) FILTER (after) AS observations_after,
       avg(speed_kmph) FILTER (NOT after) AS speed_before, avg(speed_kmph) FILTER (after) AS speed_after,
       avg(speed_kmph) FILTER (after) - avg(speed_kmph) FILTER (NOT after) AS speed_change
FROM accidents a LEFT JOIN near n USING (report_id)
GROUP BY a.report_id, accident_time, location_key, severity
