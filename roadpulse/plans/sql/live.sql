-- Shared definitions: scored live readings (scored) and the latest per key (live_state).
scored AS (
  SELECT request_id,
    CASE WHEN coalesce(location_key, '') <> '' THEN location_key WHEN coalesce(road_id, '') <> '' THEN road_id
         ELSE coalesce(district, '') || ':' || coalesce(road_name, '') END AS location_key,
    CASE WHEN coalesce(road_id, '') <> '' THEN road_id
         WHEN coalesce(location_key, '') <> '' THEN location_key
         ELSE coalesce(district, '') || ':' || coalesce(road_name, '') END AS road_id,
    coalesce(CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?')
                  THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(event_time, '(Z|[+-]\d{2}:\d{2})$') THEN event_time
                                                     ELSE event_time || '+00:00' END AS TIMESTAMPTZ)) END,
             TIMESTAMP '2024-05-01 00:00:00') AS event_time,
    floor(coalesce(speed_kmph, 0.0) * 100 + 0.5) / 100 AS avg_speed,
    CASE WHEN coalesce(speed_kmph, 0.0) < 20 THEN 'congested' WHEN coalesce(speed_kmph, 0.0) < 40 THEN 'slow' ELSE 'normal' END AS status,
    floor(least(100.0, 0.6 * greatest(0.0, 50.0 - coalesce(speed_kmph, 0.0))
          + 0.2 * ((CASE WHEN lower(CASE WHEN coalesce(weather_condition, '') <> '' THEN weather_condition ELSE 'Unknown' END) LIKE '%rain%'
                          OR lower(CASE WHEN coalesce(weather_condition, '') <> '' THEN weather_condition ELSE 'Unknown' END) LIKE '%storm%'
                         THEN 20.0 ELSE 0.0 END)
                   + (CASE WHEN coalesce(humidity_pct, 0.0) > 85 THEN 10.0 ELSE 0.0 END))
          + 0.2 * (12.0 * coalesce(accident_severity, 0.0) + 3.0 * coalesce(congestion_km, 0.0))) * 100 + 0.5) / 100 AS risk_score,
    CASE WHEN coalesce(speed_kmph, 0.0) < 20 THEN 'increase_green_light' WHEN coalesce(accident_severity, 0.0) >= 2 THEN 'reroute'
         ELSE 'monitor' END AS decision,
    list_filter([CASE WHEN coalesce(speed_kmph, 0.0) < 20 THEN 'congestion_warning' END,
                 CASE WHEN coalesce(speed_kmph, 0.0) > 60 THEN 'speeding' END], lambda x: x IS NOT NULL) AS alerts
  FROM live_ingest
),
live_state AS (
  SELECT location_key, road_id, request_id, event_time, avg_speed, status, risk_score, decision FROM scored
  WHERE location_key <> ''
  QUALIFY row_number() OVER (PARTITION BY location_key ORDER BY event_time DESC, request_id DESC) = 1
)
