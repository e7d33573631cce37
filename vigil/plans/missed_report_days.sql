WITH d AS (
  SELECT *, list_transform(list_filter(list_transform(regexp_split_to_array(coalesce(post_weekday, ''), '[,，]'), lambda x: trim(x)), lambda x: x <> ''), lambda x: TRY_CAST(x AS INTEGER)) AS w, list_transform(list_filter(list_transform(regexp_split_to_array(coalesce(post_day, ''), '[,，]'), lambda x: trim(x)), lambda x: x <> ''), lambda x: TRY_CAST(x AS INTEGER)) AS md
  FROM report_defs),
days AS (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS day),
due AS (
  SELECT d.id AS report_id, days.day, d.builder_name FROM d, days
  WHERE (d.delete_time IS NULL OR d.delete_time > days.day::TIMESTAMP)
    AND ((len(w) = 0 AND len(md) = 0) OR list_contains(w, isodow(days.day)) OR list_contains(md, dayofmonth(days.day)))),
sent AS (SELECT DISTINCT report_id, dt::DATE AS day FROM delivery_log WHERE lower(trim(trigger)) = 'sys')
SELECT report_id, day, builder_name FROM due
WHERE NOT EXISTS (SELECT 1 FROM sent WHERE sent.report_id = due.report_id AND sent.day = due.day)
