WITH
-- @include unified
, s AS (SELECT congestion_flag AS y, least(greatest((40.0 - speed_kmph) / 40.0, 0.0), 1.0) AS score FROM unified)
, c AS (
  SELECT CAST(count(*) FILTER (WHERE score >= 0.5 AND y = 1) AS DOUBLE) AS tp,
         CAST(count(*) FILTER (WHERE score >= 0.5 AND y = 0) AS DOUBLE) AS fp,
         CAST(count(*) FILTER (WHERE score < 0.5 AND y = 0) AS DOUBLE) AS tn,
         CAST(count(*) FILTER (WHERE score < 0.5 AND y = 1) AS DOUBLE) AS fn
  FROM s
), m AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
         CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
         tp + fn AS s1, tn + fp AS s0
  FROM c
), f AS (
  SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1,
            CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0
  FROM m
), pairs AS (
  SELECT sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END * a.n * b.n)
         / (sum(a.n * b.n)) AS auc
  FROM (SELECT score, count(*) AS n FROM s WHERE y = 1 GROUP BY score) a,
       (SELECT score, count(*) AS n FROM s WHERE y = 0 GROUP BY score) b
)
SELECT 'precision' AS metric, '0' AS class, p0 AS value FROM f
UNION ALL SELECT 'recall', '0', r0 FROM f UNION ALL SELECT 'f1', '0', f0 FROM f UNION ALL SELECT 'support', '0', s0 FROM f
UNION ALL SELECT 'precision', '1', p1 FROM f UNION ALL SELECT 'recall', '1', r1 FROM f UNION ALL SELECT 'f1', '1', f1 FROM f
UNION ALL SELECT 'support', '1', s1 FROM f
UNION ALL SELECT 'precision', 'macro avg', (p0 + p1) / 2 FROM f UNION ALL SELECT 'recall', 'macro avg', (r0 + r1) / 2 FROM f
UNION ALL SELECT 'f1', 'macro avg', (f0 + f1) / 2 FROM f
UNION ALL SELECT 'precision', 'weighted avg', (p0 * s0 + p1 * s1) / (s0 + s1) FROM f
UNION ALL SELECT 'recall', 'weighted avg', (r0 * s0 + r1 * s1) / (s0 + s1) FROM f
UNION ALL SELECT 'f1', 'weighted avg', (f0 * s0 + f1 * s1) / (s0 + s1) FROM f
UNION ALL SELECT 'accuracy', 'all', (tp + tn) / (s0 + s1) FROM f
UNION ALL SELECT 'roc_auc', 'all', auc FROM pairs
