-- Shared definitions: clean telemetry, hourly weather, clean accidents, the
-- brute-force nearest-time joins and the derived targets (unified).
clean_raw AS (
  SELECT obs_id, vehicle_id,
    CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?')
         THEN timezone('UTC', try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp"
                                            ELSE "timestamp" || '+00:00' END AS TIMESTAMPTZ)) END AS event_time,
    speed_kmph,
    coalesce(coordinates.latitude, lat) AS latitude,
    coalesce(coordinates.longitude, lng) AS longitude,
    coalesce(road.street, road_name, '') AS street,
    coalesce(road.district, district, '') AS district,
    weather_condition.condition AS own_condition,
    coalesce(weather_condition.temperature_celsius, weather_temp_c) AS own_temp_c,
    coalesce(weather_condition.humidity_percentage, humidity_pct) AS own_humidity,
    CASE WHEN regexp_full_match(estimated_time_of_arrival.eta, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?')
         THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(estimated_time_of_arrival.eta, '(Z|[+-]\d{2}:\d{2})$') THEN estimated_time_of_arrival.eta
                                            ELSE estimated_time_of_arrival.eta || '+00:00' END AS TIMESTAMPTZ)) END AS eta_time,
    CAST(coalesce(traffic_status.estimated_delay_minutes, estimated_delay) AS DOUBLE) AS reported_delay,
    coalesce(traffic_status.congestion_level, congestion_level) AS reported_level,
    alerts
  FROM vehicle_obs
),
clean AS (
  SELECT *,
    trim(regexp_replace(replace(replace(strip_accents(lower(trim(district))), 'duong', ''), 'quan', ''), '\s+', ' ', 'g'))
    || ':' ||
    trim(regexp_replace(replace(replace(strip_accents(lower(trim(street))), 'duong', ''), 'quan', ''), '\s+', ' ', 'g'))
    AS location_key
  FROM clean_raw
  WHERE event_time IS NOT NULL AND speed_kmph IS NOT NULL AND NOT isnan(speed_kmph)
    AND latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
    AND speed_kmph BETWEEN 0 AND 180 AND abs(latitude) <= 90 AND abs(longitude) <= 180
),
hourly AS (
  SELECT doc_id, timezone('UTC', try_cast(d.datetime || 'T' || h.datetime || '+07:00' AS TIMESTAMPTZ)) AS weather_time,
         floor((coalesce(h.temp, d.temp, 77.0) - 32) * 5 / 9 * 100 + 0.5) / 100 AS temp_c,
         coalesce(h.humidity, d.humidity, 0.0) AS humidity,
         coalesce(h.conditions, d.conditions, 'Unknown') AS conditions
  FROM (SELECT doc_id, d, unnest(d.hours) AS h FROM (SELECT doc_id, unnest(days) AS d FROM weather_feed) WHERE d.hours IS NOT NULL)
  WHERE regexp_full_match(h.datetime, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
),
acc AS (
  SELECT report_id, t AS accident_time,
    CAST(CASE WHEN coalesce(accident_severity, 0) <> 0 THEN accident_severity ELSE 0 END AS INTEGER) AS severity,
    CASE WHEN coalesce(congestion_km, 0) <> 0 AND NOT isnan(congestion_km) THEN congestion_km ELSE 0.0 END AS congestion_km,
    number_of_vehicles, description,
    trim(regexp_replace(replace(replace(strip_accents(lower(trim(dn))), 'duong', ''), 'quan', ''), '\s+', ' ', 'g'))
    || ':' ||
    trim(regexp_replace(replace(replace(strip_accents(lower(trim(rn))), 'duong', ''), 'quan', ''), '\s+', ' ', 'g'))
    AS location_key
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(accident_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?')
           THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(accident_time, '(Z|[+-]\d{2}:\d{2})$') THEN accident_time
                                              ELSE accident_time || '+00:00' END AS TIMESTAMPTZ)) END AS t,
      CASE WHEN coalesce(road_name, '') <> '' THEN road_name ELSE '' END AS rn,
      CASE WHEN coalesce(district, '') <> '' THEN district ELSE '' END AS dn
    FROM accident_reports)
  WHERE t IS NOT NULL
),
jw AS (
  SELECT c.obs_id, w.weather_time, w.temp_c, w.humidity, w.conditions
  FROM clean c JOIN hourly w
    ON w.weather_time BETWEEN c.event_time - INTERVAL 5 MINUTE AND c.event_time + INTERVAL 5 MINUTE
  WHERE w.weather_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.obs_id ORDER BY abs(epoch_us(w.weather_time) - epoch_us(c.event_time)),
                                                     (w.weather_time > c.event_time), w.doc_id DESC) = 1
),
ja AS (
  SELECT c.obs_id, a.report_id, a.severity, a.congestion_km, a.number_of_vehicles, a.description
  FROM clean c JOIN acc a
    ON a.location_key = c.location_key
   AND a.accident_time BETWEEN c.event_time - INTERVAL 5 MINUTE AND c.event_time + INTERVAL 5 MINUTE
  QUALIFY row_number() OVER (PARTITION BY c.obs_id ORDER BY abs(epoch_us(a.accident_time) - epoch_us(c.event_time)),
                                                     (a.accident_time > c.event_time), a.report_id DESC) = 1
),
joined AS (
  SELECT c.*, jw.weather_time, jw.temp_c AS w_temp, jw.humidity AS w_humidity, jw.conditions AS w_conditions,
         ja.report_id, CAST(coalesce(ja.severity, 0) AS INTEGER) AS accident_severity,
         coalesce(ja.congestion_km, 0.0) AS accident_km,
         CAST(coalesce(ja.number_of_vehicles, 0) AS INTEGER) AS accident_vehicles,
         coalesce(ja.description, '') AS accident_description,
         coalesce(jw.conditions, c.own_condition) AS weather_used,
         coalesce(jw.temp_c, c.own_temp_c) AS temp_used,
         coalesce(jw.humidity, c.own_humidity) AS humidity_used
  FROM clean c LEFT JOIN jw USING (obs_id) LEFT JOIN ja USING (obs_id)
),
targets AS (
  SELECT *,
    CASE WHEN speed_kmph < 20 THEN 'High' WHEN speed_kmph < 40 THEN 'Moderate' ELSE 'Low' END AS congestion_level,
    CASE WHEN speed_kmph < 20 THEN 1 ELSE 0 END AS congestion_flag,
    CASE WHEN speed_kmph < 20 THEN 'congested' WHEN speed_kmph < 40 THEN 'slow' ELSE 'normal' END AS status,
    floor(least(greatest(0.6 * greatest(0.0, 50.0 - speed_kmph)
      + 0.2 * ((CASE WHEN lower(coalesce(weather_used, '')) LIKE '%rain%' OR lower(coalesce(weather_used, '')) LIKE '%storm%'
                      OR lower(coalesce(weather_used, '')) LIKE '%thunder%' THEN 20.0 ELSE 0.0 END)
               + (CASE WHEN humidity_used > 85 THEN 10.0 ELSE 0.0 END))
      + 0.2 * (12.0 * accident_severity + 3.0 * accident_km), 0.0), 100.0) * 100 + 0.5) / 100 AS risk_score,
    floor(least(greatest(greatest(0.0, 40.0 - speed_kmph) / 40 * 15 + 1.5 * accident_severity + 1.2 * accident_km, 0.0), 120.0) * 10 + 0.5) / 10 AS d0,
    (epoch_us(eta_time) - epoch_us(event_time)) / 60000000.0 AS m
  FROM joined
),
unified AS (
  SELECT *,
    floor(greatest(least(greatest(t1, 1.0), 240.0), d0 + 1) * 10 + 0.5) / 10 AS travel_minutes,
    floor(greatest(least(greatest(t1, 1.0), 240.0), floor(greatest(least(greatest(t1, 1.0), 240.0), d0 + 1) * 10 + 0.5) / 10) * 10 + 0.5) / 10 AS eta_minutes,
    d0 AS delay_minutes
  FROM (SELECT *, CASE WHEN m IS NOT NULL AND m >= 0 THEN floor(m * 10 + 0.5) / 10
                       ELSE floor((12 + 1.6 * accident_km + d0) * 10 + 0.5) / 10 END AS t1 FROM targets)
)
