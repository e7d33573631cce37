WITH cells AS (
  SELECT 'name' AS "column", name AS v FROM report_defs
  UNION ALL SELECT 'post_weekday', post_weekday FROM report_defs
  UNION ALL SELECT 'post_day', post_day FROM report_defs
  UNION ALL SELECT 'receiver', receiver FROM report_defs
  UNION ALL SELECT 'builder_name', builder_name FROM report_defs
  UNION ALL SELECT 'remarks', remarks FROM report_defs
  UNION ALL SELECT 'creator', creator FROM report_defs
  UNION ALL SELECT c, c FROM (VALUES ('name'), ('post_weekday'), ('post_day'), ('receiver'),
                                     ('builder_name'), ('remarks'), ('creator')) t(c)),
w AS (SELECT "column", max(length(v) + length(regexp_replace(v, '[\x00-\x7F]', '', 'g'))) AS w
      FROM cells WHERE v IS NOT NULL GROUP BY "column")
SELECT "column", (least(greatest(w, 9), 50) + 1)::INTEGER AS width FROM w
