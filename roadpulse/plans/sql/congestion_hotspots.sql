WITH
-- @include unified
, g AS (SELECT location_key, count(*) AS congested, floor((CAST(sum(CAST(risk_score AS DECIMAL(38, 2))) AS DOUBLE) / count(risk_score)) * 100 + 0.5) / 100 AS avg_risk
        FROM unified WHERE status = 'congested' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY congested DESC, location_key) AS INTEGER) AS rank, location_key, congested, avg_risk
FROM g ORDER BY rank LIMIT 10
