WITH facts AS (
  SELECT * FROM stock_facts
  QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY loaded_at DESC) = 1),
main AS (SELECT warehouse, sum(amount)::DECIMAL(38,2) AS returns, count(*) AS return_rows FROM facts WHERE amount < 0 GROUP BY warehouse),
q AS (SELECT quantile_cont(returns::DOUBLE, 0.1) AS q FROM main)
SELECT warehouse, returns, return_rows, CASE WHEN returns::DOUBLE <= (SELECT q FROM q) THEN 'red' END AS flag FROM main
