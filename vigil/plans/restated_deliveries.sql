-- All versions known at each moment, and the newest of each fact among them.
WITH sends AS (
  SELECT DISTINCT id, report_id, dt FROM delivery_log
  WHERE dt IS NOT NULL AND coalesce(lower(trim(trigger)), '') <> 'test'
    AND report_id IN (SELECT id FROM report_defs WHERE builder_name = 'two_date_diff')
), days AS (
  SELECT s.dt, max(f.day) AS day
  FROM (SELECT DISTINCT dt FROM sends) s JOIN (SELECT DISTINCT day, loaded_at FROM stock_facts) f ON f.loaded_at <= s.dt
  GROUP BY s.dt HAVING max(f.day) IS NOT NULL
), known AS (
  SELECT d.dt, d.day, f.fact_id, arg_max({'day': f.day, 'amount': coalesce(f.amount, 0)}, f.loaded_at) AS fact
  FROM days d JOIN stock_facts f ON f.loaded_at <= d.dt
  WHERE f.fact_id IN (SELECT fact_id FROM stock_facts g WHERE g.day = d.day)
  GROUP BY d.dt, d.day, f.fact_id
), sent AS (
  SELECT dt, day, sum(CASE WHEN fact.day = day THEN fact.amount ELSE 0 END) AS total FROM known GROUP BY dt, day
), final AS (
  SELECT fact.day AS day, sum(fact.amount) AS total
  FROM (SELECT arg_max({'day': day, 'amount': coalesce(amount, 0)}, loaded_at) AS fact FROM stock_facts GROUP BY fact_id)
  GROUP BY fact.day
)
SELECT s.id AS delivery_id, s.report_id, sent.day, sent.total AS sent_total, coalesce(final.total, 0) AS final_total
FROM sends s JOIN sent ON sent.dt = s.dt LEFT JOIN final ON final.day = sent.day
