WITH c AS (SELECT DISTINCT * FROM task_checks),
h AS (SELECT task_id, date_trunc('hour', ts) AS window_start, count(*) FILTER (WHERE row_count > 0) AS n
      FROM c GROUP BY task_id, date_trunc('hour', ts)),
span AS (SELECT task_id, min(window_start) AS lo, max(window_start) AS hi FROM h GROUP BY task_id),
grid AS (SELECT task_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS window_start FROM span)
SELECT task_id, window_start, 'present' AS status, n FROM h WHERE n > 0
UNION ALL
SELECT g.task_id, g.window_start, 'absent', 0 FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.task_id = g.task_id AND h.window_start = g.window_start)
