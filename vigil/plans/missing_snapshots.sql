WITH l AS (SELECT max(day) AS d FROM stock_facts),
expected AS (SELECT DISTINCT warehouse FROM stock_facts, l WHERE day BETWEEN l.d - 7 AND l.d - 1),
today AS (SELECT DISTINCT warehouse FROM stock_facts, l WHERE day = l.d)
SELECT warehouse, 'no stock snapshot today' AS message FROM expected
WHERE warehouse NOT IN (SELECT warehouse FROM today)
