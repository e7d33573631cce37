WITH facts AS (
  SELECT * FROM stock_facts
  QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY loaded_at DESC) = 1)
SELECT warehouse, sum(coalesce(amount, 0))::DECIMAL(38,2) AS total, count(*) AS n,
  avg(coalesce(qty, 0))::DOUBLE AS avg_qty, min(coalesce(amount, 0))::DECIMAL(38,2) AS min_amount,
  count(DISTINCT item) AS distinct_items, sum(DISTINCT coalesce(qty, 0))::BIGINT AS distinct_qty_sum
FROM facts GROUP BY warehouse
