WITH
-- @include unified
, r AS (
  SELECT obs_id, list_filter([
    CASE WHEN speed_kmph IS NULL OR isnan(speed_kmph) OR speed_kmph < 0 OR speed_kmph > 180 THEN 'speed' END,
    CASE WHEN event_time IS NULL THEN 'time' END,
    CASE WHEN eta_time < event_time THEN 'eta' END,
    CASE WHEN reported_delay < 0 THEN 'delay' END,
    CASE WHEN trim(reported_level) <> '' AND reported_level <>
              (CASE WHEN speed_kmph < 20 THEN 'High' WHEN speed_kmph < 40 THEN 'Moderate' ELSE 'Low' END) THEN 'level' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM clean
)
SELECT obs_id, len(reasons) > 0 AS flagged, reasons FROM r
