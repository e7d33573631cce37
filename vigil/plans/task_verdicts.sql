WITH t AS (SELECT id, CASE WHEN json_valid(task) THEN task END AS doc FROM alert_tasks),
o AS (SELECT id, doc FROM t WHERE json_type(doc) = 'OBJECT'),
req AS (SELECT * FROM (VALUES
  ('id', 'integer'), ('lastOperateTs', 'integer'), ('lastSendTs', 'integer'), ('muteSeconds', 'integer'),
  ('active', 'string'), ('at', 'string'), ('creator', 'string'), ('lastOperateStatus', 'string'),
  ('msgMaker', 'string'), ('name', 'string'), ('robot', 'string'), ('updateTime', 'string'),
  ('days', 'array'), ('weekdays', 'array'), ('operateTimes', 'array'), ('taskInfo', 'object')) r(name, kind)),
checks AS (
  SELECT o.id, req.name, list_contains(json_keys(o.doc), req.name) AS present,
    CASE req.kind
      WHEN 'integer' THEN json_type(o.doc, '$."' || req.name || '"') IN ('BIGINT', 'UBIGINT')
      WHEN 'string' THEN json_type(o.doc, '$."' || req.name || '"') = 'VARCHAR'
      WHEN 'array' THEN json_type(o.doc, '$."' || req.name || '"') = 'ARRAY'
      ELSE json_type(o.doc, '$."' || req.name || '"') = 'OBJECT' END AS type_ok,
    CASE WHEN req.name = 'operateTimes' AND json_type(o.doc, '$.operateTimes') = 'ARRAY' THEN
      coalesce(list_bool_and(list_transform(json_extract(o.doc, '$.operateTimes[*]'), lambda e:
        json_type(e) = 'OBJECT' AND coalesce(json_type(e, '$.time') IN ('BIGINT', 'UBIGINT'), false)
        AND coalesce(json_type(e, '$.completeTs') IN ('BIGINT', 'UBIGINT'), false)
        AND coalesce(json_type(e, '$.status') = 'VARCHAR', false))), true)
    ELSE true END AS items_ok
  FROM o, req),
v AS (
  SELECT id,
    coalesce(list_sort(list(name) FILTER (WHERE NOT present)), []::VARCHAR[]) AS missing,
    coalesce(list_sort(list(name) FILTER (WHERE present AND NOT (coalesce(type_ok, false) AND items_ok))), []::VARCHAR[]) AS wrong_type
  FROM checks GROUP BY id),
x AS (
  SELECT o.id, list_sort(list_filter(json_keys(o.doc), lambda k: k NOT IN
    ('id', 'lastOperateTs', 'lastSendTs', 'muteSeconds', 'active', 'at', 'creator', 'lastOperateStatus',
     'msgMaker', 'name', 'robot', 'updateTime', 'days', 'weekdays', 'operateTimes', 'taskInfo'))) AS extra
  FROM o)
SELECT t.id, coalesce(len(v.missing) = 0 AND len(v.wrong_type) = 0, false) AS valid,
  v.missing, v.wrong_type, x.extra
FROM t LEFT JOIN v USING (id) LEFT JOIN x USING (id)
