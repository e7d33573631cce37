WITH facts AS (
  SELECT * FROM stock_facts
  QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY loaded_at DESC) = 1)
SELECT region, quantile_cont(amount::DOUBLE, 0.5) AS q50, quantile_cont(amount::DOUBLE, 0.9) AS q90
FROM facts WHERE region IS NOT NULL AND amount IS NOT NULL GROUP BY region
