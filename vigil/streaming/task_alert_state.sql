WITH c AS (SELECT DISTINCT * FROM task_checks)
SELECT task_id, max(ts) AS last_run_at,
  arg_max(CASE WHEN row_count > 0 THEN 'sent' WHEN row_count = 0 THEN 'empty' ELSE 'failed' END, (ts, check_id)) AS last_status,
  max(ts) FILTER (WHERE row_count > 0) AS last_send_at
FROM c GROUP BY task_id
