WITH RECURSIVE checks AS (SELECT DISTINCT * FROM task_checks WHERE row_count > 0),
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
cand AS (SELECT * FROM sl WHERE NOT has_slots OR slot IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY ts, check_id) AS rn FROM cand),
walk(task_id, rn, check_id, ts, slot, last_ts, last_day, last_slot, fired) AS (
  SELECT task_id, rn, check_id, ts, slot, ts, day, slot, true FROM o WHERE rn = 1
  UNION ALL
  SELECT task_id, rn, check_id, ts, slot,
    CASE WHEN f THEN ts ELSE last_ts END, CASE WHEN f THEN day ELSE last_day END,
    CASE WHEN f THEN slot ELSE last_slot END, f
  FROM (
    SELECT o.task_id, o.rn, o.check_id, o.ts, o.slot, o.day, w.last_ts, w.last_day, w.last_slot,
      o.ts > w.last_ts + to_seconds(o.mute)
        AND (o.slot IS NULL OR w.last_slot IS NULL OR o.slot <> w.last_slot OR o.day <> w.last_day) AS f
    FROM walk w JOIN o ON o.task_id = w.task_id AND o.rn = w.rn + 1))
SELECT check_id, task_id, slot::INTEGER AS slot, ts FROM walk WHERE fired
