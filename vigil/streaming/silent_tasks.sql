WITH c AS (SELECT DISTINCT task_id, ts FROM task_checks),
span AS (SELECT min(ts) AS lo, max(ts) AS hi FROM c),
tasks AS (SELECT id AS task_id FROM alert_tasks
          WHERE json_valid(task) AND json_type(CASE WHEN json_valid(task) THEN task END) = 'OBJECT'
            AND json_type(CASE WHEN json_valid(task) THEN task END, '$.active') = 'VARCHAR'
            AND json_extract_string(CASE WHEN json_valid(task) THEN task END, '$.active') = '1'),
marks AS (SELECT task_id, ts, true AS own FROM c SEMI JOIN tasks USING (task_id)
          UNION ALL SELECT task_id, lo, false FROM tasks, span UNION ALL SELECT task_id, hi, false FROM tasks, span),
following AS (SELECT task_id, ts, lead(ts) OVER w AS next_ts, lead(own) OVER w AS next_own FROM marks
              WINDOW w AS (PARTITION BY task_id ORDER BY ts, own DESC))
SELECT task_id, ts AS silent_from, CASE WHEN next_own THEN next_ts END AS resumed_at
FROM following WHERE next_ts > ts + INTERVAL 24 HOUR
