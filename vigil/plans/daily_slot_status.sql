WITH checks AS (SELECT DISTINCT * FROM task_checks WHERE row_count IS NOT NULL),
t AS (SELECT id AS task_id, CASE WHEN json_valid(task) THEN task END AS doc FROM alert_tasks),
s AS (
  SELECT task_id,
    coalesce(list_filter(list_transform(CASE WHEN json_type(doc, '$.operateTimes') = 'ARRAY' THEN json_extract(doc, '$.operateTimes[*]') END,
                  lambda e: CASE WHEN json_type(e, '$.time') IN ('BIGINT', 'UBIGINT') THEN json_extract(e, '$.time')::INTEGER END),
           lambda x: x IS NOT NULL), []::INTEGER[]) AS slots,
    CASE WHEN json_type(doc, '$.muteSeconds') IN ('BIGINT', 'UBIGINT') THEN json_extract(doc, '$.muteSeconds')::BIGINT ELSE 0 END AS mute
  FROM t WHERE json_type(doc) = 'OBJECT'),
sl AS (
  SELECT c.*, coalesce(s.slots, []::INTEGER[]) AS slots, coalesce(s.mute, 0) AS mute,
    len(coalesce(s.slots, []::INTEGER[])) > 0 AS has_slots, c.ts::DATE AS day,
    list_max(list_filter(coalesce(s.slots, []::INTEGER[]),
      lambda x: (hour(c.ts) * 3600 + minute(c.ts) * 60 + second(c.ts)) - x >= 0
            AND (hour(c.ts) * 3600 + minute(c.ts) * 60 + second(c.ts)) - x < 3600)) AS slot
  FROM checks c LEFT JOIN s USING (task_id)),
fired AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY task_id, day, slot ORDER BY ts, check_id) AS k
                 FROM sl WHERE has_slots AND slot IS NOT NULL) WHERE k = 1
  UNION ALL BY NAME
  SELECT *, 1 AS k FROM sl WHERE NOT has_slots),
grid AS (SELECT DISTINCT task_id, day, unnest(slots) AS slot FROM sl WHERE has_slots),
latest AS (SELECT task_id, day, max(slot) AS latest FROM fired WHERE slot IS NOT NULL GROUP BY task_id, day)
SELECT g.task_id, g.day, g.slot::INTEGER AS slot,
  CASE WHEN f.row_count > 0 THEN 'sent' WHEN f.row_count IS NOT NULL THEN 'empty'
       WHEN l.latest > g.slot THEN 'abandoned' ELSE 'ready' END AS status
FROM grid g LEFT JOIN fired f ON f.task_id = g.task_id AND f.day = g.day AND f.slot = g.slot
LEFT JOIN latest l ON l.task_id = g.task_id AND l.day = g.day
