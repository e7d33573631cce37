WITH facts AS (
  SELECT * FROM stock_facts
  QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY loaded_at DESC) = 1),
cur AS (SELECT max(day) AS d FROM stock_facts),
prev AS (SELECT max(day) AS d FROM stock_facts WHERE day < (SELECT d FROM cur) - 7),
t AS (SELECT
  coalesce(sum(coalesce(amount, 0)) FILTER (WHERE day = (SELECT d FROM prev)), 0) AS previous,
  coalesce(sum(coalesce(amount, 0)) FILTER (WHERE day = (SELECT d FROM cur)), 0) AS current
  FROM facts)
SELECT (SELECT d FROM prev) AS previous_day, (SELECT d FROM cur) AS current_day,
       previous::DECIMAL(38,2) AS previous, current::DECIMAL(38,2) AS current,
       (current - previous)::DECIMAL(38,2) AS change,
       CASE WHEN previous = 0 THEN NULL ELSE (current - previous)::DOUBLE / previous::DOUBLE END AS ratio
FROM t
