SELECT warehouse, count(*) AS n, sum(amount)::DECIMAL(38,2) AS amount FROM stock_facts
WHERE day >= DATE '2025-06-01' GROUP BY warehouse
