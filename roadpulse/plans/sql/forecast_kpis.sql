WITH
-- @include observations
, -- @include forecast
, r AS (SELECT *, row_number() OVER (PARTITION BY h ORDER BY delay, road_id) AS pos, count(*) OVER (PARTITION BY h) AS n FROM fc)
SELECT CAST(h AS INTEGER) AS horizon, count(*) AS roads,
       count(*) FILTER (WHERE predicted_status = 'congested') AS congested,
       count(*) FILTER (WHERE probability < 0.2) AS low_p,
       count(*) FILTER (WHERE probability >= 0.7) AS high_p,
       floor(100 * avg(probability) * 10 + 0.5) / 10 AS mean_p_pct,
       floor(avg(delay) FILTER (WHERE pos > floor(n / 10) AND pos <= n - floor(n / 10)) * 10 + 0.5) / 10 AS trimmed_delay
FROM r GROUP BY h
