WITH records AS (
  SELECT obs_id, source_file, (SELECT v FROM (SELECT vehicle_obs.* EXCLUDE (obs_id, source_file, file_mtime)) v) AS record FROM vehicle_obs
)
SELECT min(obs_id) AS obs_id, arg_min(source_file, obs_id) AS source_file, count(*) AS copies
FROM records GROUP BY record
