WITH
-- @include unified
SELECT CAST(hour(event_time) AS INTEGER) AS hour, count(*) AS events,
       floor((CAST(sum(CAST(speed_kmph AS DECIMAL(38, 6))) AS DOUBLE) / count(speed_kmph)) * 100 + 0.5) / 100 AS avg_speed, floor((CAST(sum(CAST(risk_score AS DECIMAL(38, 2))) AS DOUBLE) / count(risk_score)) * 100 + 0.5) / 100 AS avg_risk
FROM unified GROUP BY 1
