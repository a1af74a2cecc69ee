-- Shared definitions: flat scored observations (obs) and the road snapshot (roads).
obs_flat AS (
  SELECT
    obs_id,
    source_file,
    road_id AS raw_road_id,
    CASE WHEN coalesce(road.street, '') <> '' THEN road.street
         WHEN coalesce(road_name, '') <> '' THEN road_name ELSE '' END AS road_name,
    CASE WHEN coalesce(road.district, '') <> '' THEN road.district
         WHEN coalesce(district, '') <> '' THEN district ELSE '' END AS district,
    CASE WHEN coalesce(coordinates.latitude, 0) <> 0 AND NOT isnan(coordinates.latitude) THEN coordinates.latitude
         WHEN coalesce(lat, 0) <> 0 AND NOT isnan(lat) THEN lat ELSE 0.0 END AS lat,
    CASE WHEN coalesce(coordinates.longitude, 0) <> 0 AND NOT isnan(coordinates.longitude) THEN coordinates.longitude
         WHEN coalesce(lng, 0) <> 0 AND NOT isnan(lng) THEN lng ELSE 0.0 END AS lng,
    CASE WHEN coalesce(speed_kmph, 0) <> 0 AND NOT isnan(speed_kmph) THEN speed_kmph ELSE 0.0 END AS speed,
    CAST(CASE WHEN coalesce(vehicle_count, 0) <> 0 THEN vehicle_count
              WHEN coalesce(passenger_count, 0) <> 0 THEN passenger_count ELSE 0 END AS INTEGER) AS vehicle_count,
    vehicle_id,
    CASE WHEN coalesce(vehicle_type, '') <> '' THEN vehicle_type ELSE 'Unknown' END AS vehicle_type,
    floor(CASE WHEN coalesce(fuel_level_percentage, 0) <> 0 THEN fuel_level_percentage
               WHEN coalesce(fuel_level, 0) <> 0 AND NOT isnan(fuel_level) THEN fuel_level ELSE 0.0 END * 10 + 0.5) / 10 AS fuel_level,
    coalesce(passenger_count, 0) AS passenger_count,
    CASE WHEN coalesce(traffic_status.congestion_level, '') <> '' THEN traffic_status.congestion_level
         WHEN coalesce(congestion_level, '') <> '' THEN congestion_level ELSE 'Low' END AS congestion_level,
    floor(CASE WHEN coalesce(traffic_status.estimated_delay_minutes, 0) <> 0 THEN traffic_status.estimated_delay_minutes
               WHEN coalesce(estimated_delay, 0) <> 0 AND NOT isnan(estimated_delay) THEN estimated_delay ELSE 0.0 END * 10 + 0.5) / 10 AS estimated_delay,
    CASE WHEN coalesce(weather_condition.condition, '') <> '' THEN weather_condition.condition ELSE 'Unknown' END AS weather_condition,
    CASE WHEN coalesce(weather_condition.humidity_percentage, 0) <> 0 AND NOT isnan(weather_condition.humidity_percentage) THEN weather_condition.humidity_percentage
         WHEN coalesce(humidity_pct, 0) <> 0 AND NOT isnan(humidity_pct) THEN humidity_pct ELSE 0.0 END AS humidity_pct,
    CASE WHEN coalesce(accident_severity, 0) <> 0 AND NOT isnan(accident_severity) THEN accident_severity ELSE 0.0 END AS accident_severity,
    CASE WHEN coalesce(congestion_km, 0) <> 0 AND NOT isnan(congestion_km) THEN congestion_km ELSE 0.0 END AS congestion_km,
    coalesce(len(list_filter(alerts, lambda a: a.type = 'Speeding')) > 0, false) AS has_speeding_alert,
    coalesce(len(list_filter(alerts, lambda a: a.type = 'Low Fuel')) > 0, false) AS has_low_fuel_alert,
    coalesce(
      CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?')
           THEN timezone('UTC', try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp"
                                              ELSE "timestamp" || '+00:00' END AS TIMESTAMPTZ)) END,
      TIMESTAMP '2024-05-01 00:00:00') AS event_time
  FROM vehicle_obs
),
obs AS (
  SELECT
    obs_id, source_file,
    CASE WHEN coalesce(raw_road_id, '') <> '' THEN raw_road_id ELSE lower(district || ':' || road_name) END AS road_id,
    lower(district || ':' || road_name) AS location_key,
    road_name, district, lat, lng,
    floor(speed * 100 + 0.5) / 100 AS avg_speed,
    speed, vehicle_count, vehicle_id, vehicle_type, fuel_level, passenger_count,
    CASE WHEN speed < 20 THEN 'congested' WHEN speed < 40 THEN 'slow' ELSE 'normal' END AS status,
    congestion_level, estimated_delay,
    floor(least(100.0, 0.6 * greatest(0.0, 50.0 - speed)
          + 0.2 * ((CASE WHEN lower(weather_condition) LIKE '%rain%' OR lower(weather_condition) LIKE '%storm%' THEN 20.0 ELSE 0.0 END)
                   + (CASE WHEN humidity_pct > 85 THEN 10.0 ELSE 0.0 END))
          + 0.2 * (12.0 * accident_severity + 3.0 * congestion_km)) * 100 + 0.5) / 100 AS risk_score,
    weather_condition, humidity_pct, accident_severity, congestion_km,
    has_speeding_alert, has_low_fuel_alert, event_time
  FROM obs_flat
),
roads AS (
  SELECT road_id, obs_id, location_key, road_name, district, lat, lng, avg_speed, vehicle_count,
         fuel_level, status, congestion_level, estimated_delay, risk_score, weather_condition,
         has_speeding_alert, has_low_fuel_alert, event_time
  FROM obs
  QUALIFY row_number() OVER (PARTITION BY road_id ORDER BY event_time DESC, obs_id DESC) = 1
)
