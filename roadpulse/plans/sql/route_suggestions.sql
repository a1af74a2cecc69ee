WITH
-- @include observations
, -- @include routes
SELECT f.request_id, 'R' || CAST(f.rank AS VARCHAR) AS route_id, f.route_type, f.via_road,
       floor(km * 100 + 0.5) / 100 AS distance_km, floor(travel * 100 + 0.5) / 100 AS travel_minutes,
       floor(delay * 100 + 0.5) / 100 AS delay_minutes, floor(total * 100 + 0.5) / 100 AS total_minutes,
       floor(risk * 100 + 0.5) / 100 AS risk, score,
       CASE WHEN speed < 18 OR risk > 70 THEN 'avoid_at_peak' WHEN delay > 18 THEN 'keep_backup' ELSE 'preferred' END AS advice,
       coalesce((SELECT list(r.road_id ORDER BY r.rk) FROM (SELECT * FROM risky x WHERE x.request_id = f.request_id
                  AND x.road_id IS DISTINCT FROM f.via_road ORDER BY x.rk LIMIT 3) r), CAST([] AS VARCHAR[])) AS avoid_roads
FROM final f WHERE f.from_id <> f.to_id
