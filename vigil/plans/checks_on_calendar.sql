WITH checks AS (SELECT DISTINCT * FROM task_checks)
SELECT check_id, ts,
  dayofmonth(ts) IN (1, 15) OR isodow(ts) = 1 AS keep_any,
  dayofmonth(ts) IN (1, 15) AND isodow(ts) = 1 AS keep_all
FROM checks
