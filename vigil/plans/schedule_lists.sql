WITH parts AS (
  SELECT id,
    list_filter(list_transform(regexp_split_to_array(coalesce(post_weekday, ''), '[,，]'), lambda x: trim(x)), lambda x: x <> '') AS w,
    list_filter(list_transform(regexp_split_to_array(coalesce(post_day, ''), '[,，]'), lambda x: trim(x)), lambda x: x <> '') AS d
  FROM report_defs)
SELECT id,
  list_filter(w, lambda x, i: x IN ('1','2','3','4','5','6','7') AND list_position(w, x) = i) AS weekdays,
  list_filter(d, lambda x, i: list_contains(list_transform(range(1, 32), lambda n: n::VARCHAR), x)
                            AND list_position(d, x) = i) AS days
FROM parts
