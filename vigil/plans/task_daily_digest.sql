WITH m AS (SELECT task_id, dt::DATE AS day, said FROM robot_messages),
c AS (SELECT task_id, day, count(*) AS messages,
        count(*) FILTER (WHERE trim(coalesce(said, '')) IN ('', '[empty result]')) AS empty_messages
      FROM m GROUP BY task_id, day),
x AS (SELECT task_id, day, count(DISTINCT mention) AS mentions FROM (
        SELECT task_id, day, unnest(regexp_extract_all(said, '[0-9]{11}')) AS mention FROM m) GROUP BY task_id, day),
t AS (SELECT id, coalesce(CASE WHEN json_valid(task) THEN json_type(task) = 'OBJECT' END, false) AS ok FROM alert_tasks)
SELECT c.task_id, c.day, c.messages, c.empty_messages, coalesce(x.mentions, 0) AS mentions,
  coalesce(t.ok, false) AS task_valid
FROM c LEFT JOIN x USING (task_id, day) LEFT JOIN t ON t.id = c.task_id
