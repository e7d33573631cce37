WITH days AS (SELECT DISTINCT day AS d FROM stock_facts),
used AS (
  SELECT d, 'sent' AS kind, f.* FROM days JOIN stock_facts f ON f.loaded_at <= d + INTERVAL 33 HOUR
  UNION ALL
  SELECT d, 'final', f.* FROM days CROSS JOIN stock_facts f),
latest AS (
  SELECT d, kind, fact_id, arg_max(struct_pack(day := day, region := region, amount := coalesce(amount, 0)), loaded_at) AS f
  FROM used GROUP BY ALL),
totals AS (
  SELECT d, kind, f.region AS region,
    sum(f.amount) FILTER (f.day = d) AS total, sum(f.amount) FILTER (f.day = d - 1) AS before
  FROM latest WHERE f.region IS NOT NULL AND f.day BETWEEN d - 1 AND d GROUP BY ALL),
alerts AS (
  SELECT *, CASE WHEN before IS NULL OR total IS NULL OR before = 0 THEN 'none'
                 WHEN sign(before) * (total - before) * 20 >= abs(before) THEN 'increase'
                 WHEN sign(before) * (total - before) * 20 <= -abs(before) THEN 'decrease' ELSE 'none' END AS alert
  FROM totals)
SELECT d AS day, region, s.total AS sent_total, f.total AS final_total,
  coalesce(s.alert, 'none') AS sent_alert, coalesce(f.alert, 'none') AS final_alert
FROM (FROM alerts WHERE kind = 'sent') s FULL JOIN (FROM alerts WHERE kind = 'final') f USING (d, region)
WHERE coalesce(s.alert, 'none') <> coalesce(f.alert, 'none')
