WITH
-- @include local_accidents
, hours AS (
-- @include weather_hourly
)
SELECT report_id, accident_time, severity, weather_time,
       abs(epoch_us(weather_time) - epoch_us(accident_time)) / 60000000.0 AS minutes_apart, temp_c, humidity, conditions
FROM accidents LEFT JOIN hours ON true
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY minutes_apart, weather_time, doc_id DESC) = 1
