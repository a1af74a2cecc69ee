-- Shared definitions: silver rows (parsed, flattened telemetry).
silver_ts AS (
  SELECT *,
    CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?')
         THEN timezone('UTC', try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp"
                                            ELSE "timestamp" || '+00:00' END AS TIMESTAMPTZ)) END AS ts
  FROM vehicle_obs
),
silver AS (
  SELECT obs_id, vehicle_id, vehicle_type, speed_kmph, fuel_level_percentage, passenger_count,
         road.street AS street, road.district AS district,
         coordinates.latitude AS latitude, coordinates.longitude AS longitude,
         traffic_status.congestion_level AS congestion_level,
         ts AS event_ts, CAST(ts AS DATE) AS event_date, CAST(hour(ts) AS INTEGER) AS event_hour,
         CAST(coalesce(len(alerts), 0) AS INTEGER) AS alert_count,
         coalesce(len(list_filter(alerts, lambda a: a.type = 'Speeding')) > 0, false) AS has_speeding_alert,
         coalesce(fuel_level_percentage < 20, false) AS has_fuel_alert,
         TIMESTAMP '2024-05-01 00:00:00' AS ingestion_timestamp
  FROM silver_ts
)
