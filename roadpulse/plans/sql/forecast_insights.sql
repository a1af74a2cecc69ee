WITH
-- @include observations
, -- @include forecast
, a AS (SELECT h, count(*) FILTER (WHERE predicted_status = 'congested') / count(*) AS share FROM fc GROUP BY h)
, tp AS (SELECT h, road_id AS likeliest_road, probability AS top_probability FROM fc
         QUALIFY row_number() OVER (PARTITION BY h ORDER BY probability DESC, road_id) = 1)
, td AS (SELECT h, road_id AS most_delayed_road, delay AS top_delay FROM fc
         QUALIFY row_number() OVER (PARTITION BY h ORDER BY delay DESC, road_id) = 1)
SELECT CAST(a.h AS INTEGER) AS horizon, likeliest_road, top_probability, most_delayed_road, top_delay,
       share AS congested_share, share > 0.35 AS warning
FROM a JOIN tp USING (h) JOIN td USING (h)
