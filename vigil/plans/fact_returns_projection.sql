SELECT fact_id, upper(trim(warehouse, ' ')) AS wh, amount, abs(qty) AS units
FROM stock_facts WHERE qty < 0 AND amount IS NOT NULL
