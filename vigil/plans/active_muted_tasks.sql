WITH v AS (SELECT id, CASE WHEN json_valid(task) THEN task END AS task FROM alert_tasks),
t AS (SELECT id, task FROM v WHERE json_type(task) = 'OBJECT')
SELECT id,
  CASE WHEN json_type(task, '$.name') = 'VARCHAR' THEN json_extract_string(task, '$.name') END AS name,
  json_extract(task, '$.muteSeconds')::BIGINT AS mute_seconds,
  json_array_length(task, '$.operateTimes')::INTEGER AS slots
FROM t
WHERE json_type(task, '$.active') = 'VARCHAR' AND json_extract_string(task, '$.active') = '1'
  AND json_type(task, '$.muteSeconds') IN ('BIGINT', 'UBIGINT')
  AND json_extract(task, '$.muteSeconds')::BIGINT >= 600
  AND json_type(task, '$.operateTimes') = 'ARRAY' AND json_array_length(task, '$.operateTimes') >= 1
