WITH s AS (
  SELECT 'late_loads' AS section, warehouse, count(*) AS n FROM stock_facts
  WHERE loaded_at > day::TIMESTAMP + INTERVAL 2 DAY GROUP BY warehouse
  UNION ALL
  SELECT 'null_amounts', warehouse, count(*) FROM stock_facts WHERE amount IS NULL GROUP BY warehouse)
SELECT section, warehouse, n, CASE WHEN n > 100 THEN 'amber' END AS flag FROM s
