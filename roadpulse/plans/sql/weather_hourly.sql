WITH d AS (SELECT doc_id, unnest(days) AS d FROM weather_feed)
, h AS (SELECT doc_id, d, unnest(d.hours) AS h FROM d WHERE d.hours IS NOT NULL)
, t AS (
  SELECT *, timezone('UTC', try_cast(d.datetime || 'T' || h.datetime || '+07:00' AS TIMESTAMPTZ)) AS wt
  FROM h WHERE regexp_full_match(h.datetime, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
)
SELECT doc_id, wt AS weather_time,
       floor((coalesce(h.temp, d.temp, 77.0) - 32) * 5 / 9 * 100 + 0.5) / 100 AS temp_c,
       coalesce(h.humidity, d.humidity, 0.0) AS humidity,
       coalesce(h.precip, d.precip, 0.0) AS precip,
       coalesce(h.windspeed, d.windspeed, 0.0) AS windspeed,
       coalesce(h.conditions, d.conditions, 'Unknown') AS conditions
FROM t WHERE wt IS NOT NULL
