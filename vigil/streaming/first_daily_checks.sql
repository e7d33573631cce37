SELECT task_id, day, check_id, ts FROM (
  SELECT task_id, ts::DATE AS day, check_id, ts,
    row_number() OVER (PARTITION BY task_id, ts::DATE ORDER BY ts, check_id) AS r
  FROM (SELECT DISTINCT * FROM task_checks) WHERE ts::TIME >= TIME '08:00:00') WHERE r = 1
