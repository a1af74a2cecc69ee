-- Shared definitions: resolved route requests (rt), brute-force candidates
-- (allc) and the direct / fast / safe routes with score and rank (ranked).
aliases AS (
  SELECT lower(trim(CASE WHEN coalesce(road_id, '') <> '' THEN road_id ELSE location_key END)) AS alias, 1 AS priority, road_id FROM roads
  UNION ALL SELECT lower(trim(road_name)), 2, road_id FROM roads
),
ends AS (
  SELECT request_id, 'from' AS e, from_road AS q FROM trip_requests UNION ALL SELECT request_id, 'to', to_road FROM trip_requests
),
m AS (
  SELECT ends.request_id, ends.e, a.road_id FROM ends JOIN aliases a ON lower(trim(ends.q)) = a.alias AND coalesce(a.alias, '') <> ''
  QUALIFY row_number() OVER (PARTITION BY ends.request_id, ends.e ORDER BY a.priority, a.road_id) = 1
),
rt_all AS (
  SELECT f.request_id, f.road_id AS from_id, o.road_id AS to_id,
         fr.district AS fd, tr.district AS td, fr.lat AS flat, fr.lng AS flng, tr.lat AS tlat, tr.lng AS tlng,
         fr.avg_speed AS fs, tr.avg_speed AS ts, fr.estimated_delay AS fdl, tr.estimated_delay AS tdl,
         fr.risk_score AS fr_risk, tr.risk_score AS tr_risk
  FROM m f JOIN m o ON f.request_id = o.request_id AND f.e = 'from' AND o.e = 'to'
  JOIN roads fr ON fr.road_id = f.road_id JOIN roads tr ON tr.road_id = o.road_id
),
rt AS (SELECT * FROM rt_all WHERE from_id <> to_id),
pairs AS (
  SELECT rt.request_id, rt.from_id, rt.to_id, rt.fd, rt.td, r.road_id, r.district, r.lat, r.lng, r.avg_speed,
         r.estimated_delay, r.risk_score,
         pow(sin(radians(r.lat - (rt.flat + rt.tlat) / 2) / 2), 2)
           + cos(radians((rt.flat + rt.tlat) / 2)) * cos(radians(r.lat)) * pow(sin(radians(r.lng - (rt.flng + rt.tlng) / 2) / 2), 2) AS hav
  FROM rt JOIN roads r ON r.road_id <> rt.from_id AND r.road_id <> rt.to_id
),
cand AS (
  SELECT request_id, road_id, lat, lng, avg_speed, estimated_delay, risk_score FROM pairs
  WHERE 2 * 6371.0 * atan2(sqrt(hav), sqrt(1 - hav)) <= 8.0 OR district = fd OR district = td
),
allc AS (
  SELECT * FROM cand
  UNION ALL
  SELECT rt.request_id, r.road_id, r.lat, r.lng, r.avg_speed, r.estimated_delay, r.risk_score
  FROM rt JOIN roads r ON r.road_id <> rt.from_id AND r.road_id <> rt.to_id
  WHERE rt.request_id NOT IN (SELECT request_id FROM cand)
),
scores AS (
  SELECT *, 1.3 * avg_speed - 1.1 * estimated_delay - 0.7 * risk_score AS fast_score,
            0.8 * avg_speed - 0.9 * estimated_delay - 1.6 * risk_score AS safe_score
  FROM allc
),
fast AS (SELECT * FROM scores QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fast_score DESC, road_id) = 1),
safe AS (SELECT * FROM scores QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY safe_score DESC, road_id) = 1),
risky AS (SELECT request_id, road_id, row_number() OVER (PARTITION BY request_id ORDER BY risk_score DESC, road_id) AS rk FROM scores),
legs AS (
  SELECT request_id, 'direct' AS route_type, 0 AS kind_order, CAST(NULL AS VARCHAR) AS via_road,
         [flat, tlat] AS lats, [flng, tlng] AS lngs, [fs, ts] AS speeds, [fdl, tdl] AS delays, [fr_risk, tr_risk] AS risks,
         from_id, to_id, flat, flng, tlat, tlng, fd, td
  FROM rt_all
  UNION ALL
  SELECT rt.request_id, 'fast', 1, f.road_id, [flat, f.lat, tlat], [flng, f.lng, tlng], [fs, f.avg_speed, ts],
         [fdl, f.estimated_delay, tdl], [fr_risk, f.risk_score, tr_risk], from_id, to_id, flat, flng, tlat, tlng, fd, td
  FROM rt JOIN fast f ON f.request_id = rt.request_id
  UNION ALL
  SELECT rt.request_id, 'safe', 2, s.road_id, [flat, s.lat, tlat], [flng, s.lng, tlng], [fs, s.avg_speed, ts],
         [fdl, s.estimated_delay, tdl], [fr_risk, s.risk_score, tr_risk], from_id, to_id, flat, flng, tlat, tlng, fd, td
  FROM rt JOIN safe s ON s.request_id = rt.request_id JOIN fast f ON f.request_id = rt.request_id
  WHERE s.road_id <> f.road_id
),
metrics AS (
  SELECT *,
    greatest(0.2, 2 * 6371.0 * atan2(sqrt(pow(sin(radians(tlat - flat) / 2), 2) + cos(radians(flat)) * cos(radians(tlat)) * pow(sin(radians(tlng - flng) / 2), 2)),
                                     sqrt(1 - (pow(sin(radians(tlat - flat) / 2), 2) + cos(radians(flat)) * cos(radians(tlat)) * pow(sin(radians(tlng - flng) / 2), 2))))) AS direct_km,
    list_sum(list_transform(range(1, len(lats)), lambda i:
      2 * 6371.0 * atan2(sqrt(pow(sin(radians(lats[i + 1] - lats[i]) / 2), 2) + cos(radians(lats[i])) * cos(radians(lats[i + 1])) * pow(sin(radians(lngs[i + 1] - lngs[i]) / 2), 2)),
                         sqrt(1 - (pow(sin(radians(lats[i + 1] - lats[i]) / 2), 2) + cos(radians(lats[i])) * cos(radians(lats[i + 1])) * pow(sin(radians(lngs[i + 1] - lngs[i]) / 2), 2)))))) AS legs_km,
    greatest(8.0, list_sum(list_transform(speeds, lambda x: coalesce(x, 20.0))) / len(speeds)) AS speed,
    greatest(0.0, 0.75 * list_sum(list_transform(delays, lambda x: coalesce(x, 0.0)))) AS delay,
    list_sum(list_transform(risks, lambda x: coalesce(x, 0.0))) / len(risks) AS risk
  FROM legs
),
routes AS (
  SELECT *, CASE WHEN legs_km <= 0 THEN direct_km * (1 + 0.12 * (len(lats) - 2)) ELSE legs_km END AS km FROM metrics
),
scored AS (
  SELECT *, greatest(1.0, km / speed * 60) AS travel, greatest(1.0, km / speed * 60) + delay AS total,
         1.2 * speed - 1.5 * delay - 0.8 * risk AS raw FROM routes
),
ranked AS (
  SELECT *, floor(100 * (raw - min(raw) OVER (PARTITION BY request_id))
                  / greatest(1e-6, max(raw) OVER (PARTITION BY request_id) - min(raw) OVER (PARTITION BY request_id)) * 10 + 0.5) / 10 AS score
  FROM scored
),
final AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, kind_order) AS rank FROM ranked
)
