-- Shared definition: clean accidents with times that lack an offset read as the city's own (+07:00).
accidents AS (
  SELECT c.* REPLACE (c.accident_time - CASE WHEN regexp_matches(r.accident_time, '(Z|[+-]\d{2}:\d{2})$')
                                             THEN INTERVAL 0 HOUR ELSE INTERVAL 7 HOUR END AS accident_time)
  FROM (
-- @include clean_accidents
  ) c JOIN accident_reports r USING (report_id)
)
