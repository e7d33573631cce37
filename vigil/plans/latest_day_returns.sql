SELECT warehouse, count(*) AS n FROM stock_facts
WHERE day = (SELECT max(day) FROM stock_facts) AND amount < 0 GROUP BY warehouse
