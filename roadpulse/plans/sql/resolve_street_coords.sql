WITH r AS (
  SELECT obs_id, coalesce(road.street, road_name) AS street, coalesce(road.district, district) AS district,
         coalesce(coordinates.latitude, lat) AS la, coalesce(coordinates.longitude, lng) AS ln
  FROM vehicle_obs
), g AS (SELECT street, district, arg_min({'lat': lat, 'lng': lng, 'path': path}, road_id) AS geo FROM road_catalog GROUP BY street, district)
SELECT r.obs_id,
       CASE WHEN g.geo IS NOT NULL THEN g.geo.lat ELSE r.la END AS lat,
       CASE WHEN g.geo IS NOT NULL THEN g.geo.lng ELSE r.ln END AS lng,
       CASE WHEN g.geo IS NOT NULL THEN g.geo.path ELSE [] END AS path,
       CASE WHEN g.geo IS NOT NULL THEN 'catalog' ELSE 'reported' END AS source
FROM r LEFT JOIN g ON r.street = g.street AND r.district = g.district
