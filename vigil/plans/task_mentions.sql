SELECT id,
  CASE WHEN json_type(task) = 'OBJECT' AND json_type(task, '$.at') = 'VARCHAR'
       THEN regexp_extract_all(json_extract_string(task, '$.at'), '[0-9]{11}') END AS mentions
FROM (SELECT id, CASE WHEN json_valid(task) THEN task END AS task FROM alert_tasks)
