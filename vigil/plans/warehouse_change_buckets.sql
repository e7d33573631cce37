WITH facts AS (
  SELECT * FROM stock_facts
  QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY loaded_at DESC) = 1),
cur AS (SELECT max(day) AS d FROM stock_facts),
prev AS (SELECT max(day) AS d FROM stock_facts WHERE day < (SELECT d FROM cur)),
p AS (SELECT warehouse, sum(coalesce(amount, 0)) AS previous FROM facts
      WHERE day = (SELECT d FROM prev) GROUP BY warehouse),
c AS (SELECT warehouse, sum(coalesce(amount, 0)) AS current FROM facts
      WHERE day = (SELECT d FROM cur) GROUP BY warehouse),
diff AS (
  SELECT p.warehouse, p.previous, c.current, c.current - p.previous AS change,
         CASE WHEN p.previous = 0 THEN NULL
              ELSE (c.current - p.previous)::DOUBLE / p.previous::DOUBLE END AS ratio
  FROM p JOIN c ON p.warehouse = c.warehouse),
buckets AS (
  SELECT *,
    CASE WHEN ratio IS NULL THEN NULL WHEN ratio >= 0.25 THEN 'increase'
         WHEN ratio <= -0.25 THEN 'decrease' ELSE 'normal' END AS bucket_ratio,
    CASE WHEN change >= 500 THEN 'increase' WHEN change <= -500 THEN 'decrease'
         ELSE 'normal' END AS bucket_amount
  FROM diff)
SELECT warehouse, change::DECIMAL(38,2) AS change, ratio, bucket_ratio, bucket_amount FROM buckets
