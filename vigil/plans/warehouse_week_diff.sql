WITH facts AS (
  SELECT * FROM stock_facts
  QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY loaded_at DESC) = 1),
cur AS (SELECT max(day) AS d FROM stock_facts),
prev AS (SELECT max(day) AS d FROM stock_facts WHERE day < (SELECT d FROM cur) - 7),
p AS (SELECT warehouse, sum(coalesce(amount, 0)) AS previous FROM facts
      WHERE day = (SELECT d FROM prev) GROUP BY warehouse),
c AS (SELECT warehouse, sum(coalesce(amount, 0)) AS current FROM facts
      WHERE day = (SELECT d FROM cur) GROUP BY warehouse)
SELECT p.warehouse, p.previous::DECIMAL(38,2) AS previous, c.current::DECIMAL(38,2) AS current,
       (c.current - p.previous)::DECIMAL(38,2) AS change,
       CASE WHEN p.previous = 0 THEN NULL
            ELSE (c.current - p.previous)::DOUBLE / p.previous::DOUBLE END AS ratio
FROM p JOIN c ON p.warehouse = c.warehouse
