-- Each level takes what the reported places below it have left.
WITH versions AS (
  SELECT * FROM stock_facts QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY loaded_at DESC) = 1
), latest AS (
  SELECT date_trunc('month', max(day)) AS this_month FROM versions
), facts AS (
  SELECT region, warehouse, item, sku,
         CASE WHEN day < this_month THEN coalesce(amount, 0) ELSE 0 END AS previous,
         CASE WHEN day >= this_month THEN coalesce(amount, 0) ELSE 0 END AS current
  FROM versions, latest WHERE day >= this_month - INTERVAL 1 MONTH
), least AS (
  SELECT abs(sum(previous)) * 0.001 AS least FROM facts
), skus AS (
  SELECT region, warehouse, item, sku, sum(previous) AS previous, sum(current) AS current, sum(current - previous) AS own
  FROM facts GROUP BY ALL
), skus_found AS (
  SELECT *, own <> 0 AND abs(own) >= least AS found FROM skus, least
), items AS (
  SELECT region, warehouse, item, sum(previous) AS previous, sum(current) AS current, sum(CASE WHEN found THEN 0 ELSE own END) AS own
  FROM skus_found GROUP BY ALL
), items_found AS (
  SELECT *, own <> 0 AND abs(own) >= least AS found FROM items, least
), warehouses AS (
  SELECT region, warehouse, sum(previous) AS previous, sum(current) AS current, sum(CASE WHEN found THEN 0 ELSE own END) AS own
  FROM items_found GROUP BY ALL
), warehouses_found AS (
  SELECT *, own <> 0 AND abs(own) >= least AS found FROM warehouses, least
), regions AS (
  SELECT region, sum(previous) AS previous, sum(current) AS current, sum(CASE WHEN found THEN 0 ELSE own END) AS own
  FROM warehouses_found GROUP BY ALL
), regions_found AS (
  SELECT *, own <> 0 AND abs(own) >= least AS found FROM regions, least
)
SELECT 4 AS level, region, warehouse, item, sku, previous, current, own FROM skus_found WHERE found
UNION ALL SELECT 3, region, warehouse, item, NULL, previous, current, own FROM items_found WHERE found
UNION ALL SELECT 2, region, warehouse, NULL, NULL, previous, current, own FROM warehouses_found WHERE found
UNION ALL SELECT 1, region, NULL, NULL, NULL, previous, current, own FROM regions_found WHERE found
UNION ALL SELECT 0, NULL, NULL, NULL, NULL, coalesce(sum(previous), 0), coalesce(sum(current), 0),
                 coalesce(sum(CASE WHEN found THEN 0 ELSE own END), 0) FROM regions_found
