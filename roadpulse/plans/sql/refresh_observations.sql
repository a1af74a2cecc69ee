WITH l AS (SELECT source_file AS file_name, max(file_mtime) AS l_mtime, count(*) AS l_rows FROM vehicle_obs GROUP BY 1)
SELECT coalesce(l.file_name, m.file_name) AS file_name,
  CASE WHEN l.file_name IS NULL THEN 'drop'
       WHEN m.file_name IS NULL OR l.l_mtime IS DISTINCT FROM m.mtime OR NOT coalesce(m.completed, false)
            OR m.error IS NOT NULL OR (m.record_count = 0 AND l.l_rows > 0) THEN 'load'
       ELSE 'keep' END AS action,
  timezone('UTC', CASE WHEN l.file_name IS NOT NULL THEN l.l_mtime ELSE m.mtime END) AS mtime,
  CASE WHEN l.file_name IS NOT NULL THEN l.l_rows ELSE m.record_count END AS record_count,
  CASE WHEN l.file_name IS NOT NULL THEN true ELSE m.completed END AS completed,
  CASE WHEN l.file_name IS NOT NULL THEN NULL ELSE m.error END AS error
FROM l FULL OUTER JOIN load_manifest m ON l.file_name = m.file_name
