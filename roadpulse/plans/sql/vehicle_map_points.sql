SELECT obs_id, vehicle_id, vehicle_type,
       coalesce(coordinates.latitude, lat) AS lat, coalesce(coordinates.longitude, lng) AS lng,
       speed_kmph, coalesce(road.street, road_name) AS street, coalesce(road.district, district) AS district,
       coalesce(traffic_status.congestion_level, congestion_level) AS congestion_level,
       coalesce(speed_kmph > 80 AND NOT isnan(speed_kmph), false) AS speeding
FROM vehicle_obs
WHERE coalesce(coordinates.latitude, lat) IS NOT NULL AND coalesce(coordinates.longitude, lng) IS NOT NULL
ORDER BY obs_id LIMIT 1000
