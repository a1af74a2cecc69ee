WITH r AS (
  SELECT obs_id,
         CASE WHEN coalesce(road.street, '') <> '' THEN road.street ELSE road_name END AS street,
         CASE WHEN coalesce(road.district, '') <> '' THEN road.district ELSE district END AS district
  FROM vehicle_obs
), s AS (SELECT street, min(road_id) AS sid FROM road_catalog GROUP BY street),
   d AS (SELECT district, min(road_id) AS did FROM road_catalog WHERE district_rank = 1 GROUP BY district)
SELECT r.obs_id, coalesce(s.sid, d.did, 'road_' || replace(lower(coalesce(r.district, '')), ' ', '_')) AS road_id
FROM r LEFT JOIN s ON r.street = s.street LEFT JOIN d ON r.district = d.district
