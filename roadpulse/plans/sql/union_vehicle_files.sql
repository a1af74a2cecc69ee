SELECT row_number() OVER (ORDER BY source_file, obs_id) AS row_number, obs_id, source_file, vehicle_id,
       "timestamp", speed_kmph
FROM vehicle_obs
