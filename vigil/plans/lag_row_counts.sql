WITH tagged AS (
  SELECT 'south' AS series, lag_days FROM stock_facts WHERE region = 'south'
  UNION ALL SELECT 'north', lag_days FROM stock_facts WHERE region = 'north'
  UNION ALL SELECT 'late', lag_days FROM stock_facts WHERE lag_days > 7
  UNION ALL SELECT 'all', lag_days FROM stock_facts)
SELECT series, lag_days, count(*) AS n FROM tagged GROUP BY series, lag_days HAVING count(*) >= 5
