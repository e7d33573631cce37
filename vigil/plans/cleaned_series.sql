WITH pts AS (
  SELECT DISTINCT * FROM metric_points
  WHERE point_id IS NOT NULL AND metric IS NOT NULL AND x_at IS NOT NULL AND y IS NOT NULL
    AND recorded_at IS NOT NULL AND NOT isnan(y)),
seqd AS (SELECT *, row_number() OVER (PARTITION BY metric ORDER BY x_at, point_id) AS seq FROM pts),
ends AS (
  SELECT f.metric, f.x_at AS first_at, f.y AS first_y, l.x_at AS last_at, l.y AS last_y, c.points
  FROM seqd f
  JOIN (SELECT metric, max(seq) AS points FROM seqd GROUP BY metric) c ON c.metric = f.metric
  JOIN seqd l ON l.metric = f.metric AND l.seq = c.points
  WHERE f.seq = 1),
targets AS (SELECT DISTINCT metric, target_at, target FROM kpi_targets WHERE target IS NOT NULL),
consts AS (SELECT metric, first(target) AS c FROM targets WHERE target_at IS NULL GROUP BY metric),
miles AS (SELECT * FROM targets WHERE target_at IS NOT NULL AND metric NOT IN (SELECT metric FROM consts)),
path AS (
  SELECT e.metric, 1 AS pos, e.first_at AS x_at, k.c AS target FROM ends e JOIN consts k USING (metric)
  UNION ALL
  SELECT e.metric, 2, e.last_at, k.c FROM ends e JOIN consts k USING (metric)
  UNION ALL
  SELECT e.metric, 1, e.first_at, e.first_y FROM ends e WHERE e.metric IN (SELECT metric FROM miles)
  UNION ALL
  SELECT m.metric, row_number() OVER (PARTITION BY m.metric ORDER BY m.target_at) + 1, m.target_at, m.target
  FROM miles m WHERE m.metric IN (SELECT metric FROM ends))
SELECT metric, point_id, x_at, y, seq::INTEGER AS seq FROM seqd
