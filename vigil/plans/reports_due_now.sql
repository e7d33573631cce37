WITH d AS (
  SELECT *, list_transform(list_filter(list_transform(regexp_split_to_array(coalesce(post_weekday, ''), '[,，]'), lambda x: trim(x)), lambda x: x <> ''), lambda x: TRY_CAST(x AS INTEGER)) AS w, list_transform(list_filter(list_transform(regexp_split_to_array(coalesce(post_day, ''), '[,，]'), lambda x: trim(x)), lambda x: x <> ''), lambda x: TRY_CAST(x AS INTEGER)) AS md
  FROM report_defs)
SELECT id, name, builder_name, post_time FROM d
WHERE delete_time IS NULL AND complete_time IS NULL AND post_time <= 32400
  AND ((len(w) = 0 AND len(md) = 0) OR list_contains(w, 1) OR list_contains(md, 30))
