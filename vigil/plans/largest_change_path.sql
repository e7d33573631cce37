WITH facts AS (
  SELECT * FROM stock_facts
  QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY loaded_at DESC) = 1),
cur AS (SELECT max(day) AS d FROM stock_facts),
prev AS (SELECT max(day) AS d FROM stock_facts WHERE day < (SELECT d FROM cur)),
s0 AS (SELECT * FROM facts WHERE day IN ((SELECT d FROM cur), (SELECT d FROM prev))),
l1 AS (
  SELECT 1 AS level, 'region' AS dimension, region AS key,
    coalesce(sum(coalesce(amount, 0)) FILTER (WHERE day = (SELECT d FROM prev)), 0) AS previous,
    coalesce(sum(coalesce(amount, 0)) FILTER (WHERE day = (SELECT d FROM cur)), 0) AS current
  FROM s0 WHERE region IS NOT NULL GROUP BY region
  ORDER BY abs(current - previous) DESC, key LIMIT 1),
s1 AS (SELECT * FROM s0 WHERE region = (SELECT key FROM l1)),
l2 AS (
  SELECT 2 AS level, 'warehouse' AS dimension, warehouse AS key,
    coalesce(sum(coalesce(amount, 0)) FILTER (WHERE day = (SELECT d FROM prev)), 0) AS previous,
    coalesce(sum(coalesce(amount, 0)) FILTER (WHERE day = (SELECT d FROM cur)), 0) AS current
  FROM s1 WHERE warehouse IS NOT NULL GROUP BY warehouse
  ORDER BY abs(current - previous) DESC, key LIMIT 1),
s2 AS (SELECT * FROM s1 WHERE warehouse = (SELECT key FROM l2)),
l3 AS (
  SELECT 3 AS level, 'item' AS dimension, item AS key,
    coalesce(sum(coalesce(amount, 0)) FILTER (WHERE day = (SELECT d FROM prev)), 0) AS previous,
    coalesce(sum(coalesce(amount, 0)) FILTER (WHERE day = (SELECT d FROM cur)), 0) AS current
  FROM s2 WHERE item IS NOT NULL GROUP BY item
  ORDER BY abs(current - previous) DESC, key LIMIT 1),
s3 AS (SELECT * FROM s2 WHERE item = (SELECT key FROM l3)),
l4 AS (
  SELECT 4 AS level, 'sku' AS dimension, sku AS key,
    coalesce(sum(coalesce(amount, 0)) FILTER (WHERE day = (SELECT d FROM prev)), 0) AS previous,
    coalesce(sum(coalesce(amount, 0)) FILTER (WHERE day = (SELECT d FROM cur)), 0) AS current
  FROM s3 WHERE sku IS NOT NULL GROUP BY sku
  ORDER BY abs(current - previous) DESC, key LIMIT 1),
s4 AS (SELECT * FROM s3 WHERE sku = (SELECT key FROM l4))
SELECT level::INTEGER AS level, dimension, key::VARCHAR AS key, previous::DECIMAL(38,2) AS previous,
  current::DECIMAL(38,2) AS current, (current - previous)::DECIMAL(38,2) AS change
FROM (SELECT * FROM l1
UNION ALL
SELECT * FROM l2
UNION ALL
SELECT * FROM l3
UNION ALL
SELECT * FROM l4)
