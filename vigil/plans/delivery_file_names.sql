WITH names AS (
  SELECT id AS report_id, json_extract_string(info, '$.attach_name') AS attach_name FROM report_defs
  WHERE CASE WHEN json_valid(info) THEN json_type(info) = 'OBJECT' AND json_type(info, '$.attach_name') = 'VARCHAR' END)
SELECT l.id, l.report_id,
  replace(replace(replace(replace(n.attach_name, 'YYYY', strftime(l.dt, '%Y')), 'MM', strftime(l.dt, '%m')),
          'DD', strftime(l.dt, '%d')), 'WW', weekofyear(l.dt)::VARCHAR) AS file_name
FROM delivery_log l JOIN names n ON n.report_id = l.report_id
