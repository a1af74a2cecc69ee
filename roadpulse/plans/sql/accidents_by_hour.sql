WITH a AS (
  SELECT CASE WHEN regexp_full_match(accident_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?')
         THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(accident_time, '(Z|[+-]\d{2}:\d{2})$') THEN accident_time
                                            ELSE accident_time || '+00:00' END AS TIMESTAMPTZ)) END AS t
  FROM accident_reports
)
, h AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24))
, c AS (SELECT CAST(hour(t) AS INTEGER) AS hour, count(*) AS n FROM a WHERE t IS NOT NULL GROUP BY 1)
SELECT h.hour, coalesce(n, 0) AS accidents FROM h LEFT JOIN c USING (hour)
