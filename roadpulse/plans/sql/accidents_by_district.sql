WITH c AS (
  SELECT CASE WHEN coalesce(district, '') <> '' THEN district ELSE 'Unknown' END AS district, count(*) AS accidents
  FROM accident_reports GROUP BY 1
)
SELECT district, accidents, row_number() OVER (ORDER BY accidents DESC, district) AS rank FROM c
