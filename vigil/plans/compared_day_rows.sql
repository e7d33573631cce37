WITH cur AS (SELECT max(day) AS d FROM stock_facts),
prev AS (SELECT max(day) AS d FROM stock_facts, cur WHERE day < cur.d)
SELECT fact_id, day, warehouse, item, amount, loaded_at
FROM stock_facts
WHERE day = (SELECT d FROM cur) OR day = (SELECT d FROM prev)
