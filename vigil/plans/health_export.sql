SELECT 'late_loads' AS section, 'health_2025-06-30_27/late_loads' AS path,
  (SELECT count(DISTINCT warehouse) FROM stock_facts WHERE loaded_at > day::TIMESTAMP + INTERVAL 2 DAY) AS rows
UNION ALL
SELECT 'null_amounts', 'health_2025-06-30_27/null_amounts',
  (SELECT count(DISTINCT warehouse) FROM stock_facts WHERE amount IS NULL)
