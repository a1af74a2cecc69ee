WITH
-- @include observations
, past AS (
  SELECT * FROM obs WHERE obs_id IN (
    SELECT obs_id FROM vehicle_obs
    WHERE regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?')
      AND try_cast("timestamp" AS TIMESTAMP) IS NOT NULL)
)
, made AS (
  WITH roads AS (SELECT * FROM past)
  , -- @include forecast
  SELECT obs_id, road_id, h, event_time, probability, predicted_status FROM fc
)
, checked AS (
  SELECT m.*, e.status AS outcome
  FROM made m LEFT JOIN past e ON e.road_id = m.road_id
   AND e.event_time BETWEEN m.event_time + to_minutes(m.h) AND m.event_time + to_minutes(m.h + 10)
  QUALIFY row_number() OVER (PARTITION BY m.obs_id, m.h ORDER BY e.event_time, e.obs_id) = 1
)
, flags AS (
  SELECT h, probability, outcome IS NOT NULL AS known, coalesce(outcome = 'congested', false) AS came,
         predicted_status = 'congested' AS said FROM checked
)
SELECT CAST(h AS INTEGER) AS horizon, count(*) AS forecasts, count(*) FILTER (known) AS checked,
       count(*) FILTER (known AND said) AS predicted, count(*) FILTER (came) AS actual,
       count(*) FILTER (came AND said) AS hits,
       count(*) FILTER (known AND came = said) / nullif(count(*) FILTER (known), 0) AS accuracy,
       count(*) FILTER (came AND said) / nullif(count(*) FILTER (known AND said), 0) AS precision,
       count(*) FILTER (came AND said) / nullif(count(*) FILTER (came), 0) AS recall,
       avg(pow(probability - came::INT, 2)) FILTER (known) AS brier
FROM flags GROUP BY h
