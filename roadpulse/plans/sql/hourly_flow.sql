WITH
-- @include silver
, hours AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24))
, counted AS (
  SELECT CAST(substring("timestamp", 12, 2) AS INTEGER) AS hour, count(*) AS n
  FROM silver_ts WHERE ts IS NOT NULL GROUP BY 1
)
SELECT hours.hour, coalesce(n, 0) AS observations FROM hours LEFT JOIN counted USING (hour)
