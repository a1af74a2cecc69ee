WITH a AS (
  SELECT *,
    CASE WHEN regexp_full_match(accident_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?')
         THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(accident_time, '(Z|[+-]\d{2}:\d{2})$') THEN accident_time
                                            ELSE accident_time || '+00:00' END AS TIMESTAMPTZ)) END AS t,
    CASE WHEN coalesce(road_name, '') <> '' THEN road_name ELSE '' END AS rn,
    CASE WHEN coalesce(district, '') <> '' THEN district ELSE '' END AS dn
  FROM accident_reports
)
SELECT report_id, t AS accident_time,
       CAST(CASE WHEN coalesce(accident_severity, 0) <> 0 THEN accident_severity ELSE 0 END AS INTEGER) AS severity,
       CASE WHEN coalesce(congestion_km, 0) <> 0 AND NOT isnan(congestion_km) THEN congestion_km ELSE 0.0 END AS congestion_km,
       number_of_vehicles, rn AS road_name, dn AS district,
       trim(regexp_replace(replace(replace(strip_accents(lower(trim(dn))), 'duong', ''), 'quan', ''), '\s+', ' ', 'g'))
       || ':' ||
       trim(regexp_replace(replace(replace(strip_accents(lower(trim(rn))), 'duong', ''), 'quan', ''), '\s+', ' ', 'g'))
       AS location_key,
       description
FROM a WHERE t IS NOT NULL
