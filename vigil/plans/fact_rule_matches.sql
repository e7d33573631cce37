WITH facts AS (
  SELECT * FROM stock_facts
  QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY loaded_at DESC) = 1)
SELECT fact_id,
  (sku IS NULL OR sku = '') AS sku_null,
  (region IS NULL OR region <> 'north') AS region_not_north,
  coalesce(amount > 1000, false) AS big_amount,
  coalesce(qty <> 0, false) AS qty_nonzero
FROM facts
