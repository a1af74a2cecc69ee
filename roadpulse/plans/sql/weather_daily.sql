WITH d AS (SELECT doc_id, unnest(days) AS d FROM weather_feed)
SELECT doc_id, d.datetime AS date,
       floor((d.tempmax - 32) * 5 / 9 * 10 + 0.5) / 10 AS tempmax_c,
       floor((d.tempmin - 32) * 5 / 9 * 10 + 0.5) / 10 AS tempmin_c,
       floor((d.temp - 32) * 5 / 9 * 10 + 0.5) / 10 AS temp_c,
       d.humidity AS humidity, d.precip AS precip,
       floor(d.windspeed * 1.60934 * 10 + 0.5) / 10 AS windspeed_kmh,
       floor(d.windgust * 1.60934 * 10 + 0.5) / 10 AS windgust_kmh,
       floor(d.visibility * 1.60934 * 10 + 0.5) / 10 AS visibility_km,
       d.conditions AS conditions,
       list_transform(coalesce(d.hours, []), lambda h: {
         'time': h.datetime,
         'temp_c': floor((h.temp - 32) * 5 / 9 * 10 + 0.5) / 10,
         'feelslike_c': floor((h.feelslike - 32) * 5 / 9 * 10 + 0.5) / 10,
         'humidity': h.humidity, 'precip': h.precip,
         'windspeed_kmh': floor(h.windspeed * 1.60934 * 10 + 0.5) / 10,
         'conditions': h.conditions}) AS hours
FROM d
