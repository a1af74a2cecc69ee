SELECT obs_id, coalesce(vehicle_id, '') AS vehicle_id, coalesce(owner.name, '') AS owner_name,
       coalesce(vehicle_type, '') AS vehicle_type, coalesce(speed_kmph, 0.0) AS speed_kmph,
       coalesce(road.street, road_name, '') AS street, coalesce(road.district, district, '') AS district,
       coalesce(traffic_status.congestion_level, congestion_level, '') AS congestion_level,
       coalesce("timestamp", '') AS "timestamp"
FROM vehicle_obs ORDER BY obs_id LIMIT 100
