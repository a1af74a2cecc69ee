WITH
-- @include observations
SELECT road_id, lat, lng,
       CASE WHEN lower(trim(coalesce(congestion_level, ''))) IN ('high', 'congested') THEN 'congested'
            WHEN lower(trim(coalesce(congestion_level, ''))) IN ('medium', 'slow') THEN 'slow'
            WHEN lower(trim(coalesce(congestion_level, ''))) IN ('low', 'normal') THEN 'normal'
            WHEN avg_speed < 20 THEN 'congested' WHEN avg_speed < 40 THEN 'slow' ELSE 'normal' END AS map_class
FROM roads
WHERE lat IS NOT NULL AND lng IS NOT NULL AND isfinite(lat) AND isfinite(lng) AND NOT (lat = 0 AND lng = 0)
