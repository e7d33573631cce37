WITH RECURSIVE c AS (SELECT DISTINCT * FROM task_checks WHERE row_count IS NOT NULL),
o AS (SELECT task_id, check_id, ts, row_number() OVER (PARTITION BY task_id ORDER BY ts, check_id) AS rn FROM c),
walk(task_id, rn, check_id, ts, last_ts, fired) AS (
  SELECT task_id, rn, check_id, ts, ts, true FROM o WHERE rn = 1
  UNION ALL
  SELECT o.task_id, o.rn, o.check_id, o.ts,
    CASE WHEN o.ts > w.last_ts + INTERVAL 1800 SECOND THEN o.ts ELSE w.last_ts END,
    o.ts > w.last_ts + INTERVAL 1800 SECOND
  FROM walk w JOIN o ON o.task_id = w.task_id AND o.rn = w.rn + 1)
SELECT task_id, check_id, ts FROM walk WHERE fired
