WITH s AS (SELECT CAST(range AS INTEGER) AS severity FROM range(1, 6))
, c AS (SELECT CAST(accident_severity AS INTEGER) AS severity, count(*) AS n FROM accident_reports
        WHERE accident_severity BETWEEN 1 AND 5 GROUP BY 1)
SELECT s.severity, coalesce(n, 0) AS accidents FROM s LEFT JOIN c USING (severity)
