WITH d AS (SELECT doc_id, unnest(days) AS d FROM weather_feed)
SELECT doc_id, d.datetime AS date, floor((d.temp - 32) * 5 / 9 * 10 + 0.5) / 10 AS temp_c,
       d.conditions AS conditions, CAST(len(coalesce(d.hours, [])) AS INTEGER) AS hour_count
FROM d ORDER BY d.datetime DESC, doc_id DESC LIMIT 1
