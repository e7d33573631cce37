WITH t AS (SELECT warehouse, sum(amount)::DECIMAL(38,2) AS total, count(*) AS n FROM stock_facts GROUP BY warehouse),
s AS (SELECT quantile_cont(total::DOUBLE, 0.9) AS q, max(n) - min(n) AS span FROM t)
SELECT warehouse, total, n,
  CASE WHEN total < 0 THEN 'red' WHEN total::DOUBLE > (SELECT q FROM s) THEN 'amber' END AS total_flag,
  CASE WHEN n > 0.25 * (SELECT span FROM s) THEN 'blue' END AS n_flag
FROM t
