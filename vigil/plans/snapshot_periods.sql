WITH cur AS (SELECT max(day) AS d FROM stock_facts),
iv AS (SELECT * FROM (VALUES (0), (1), (7)) t(interval))
SELECT iv.interval::INTEGER AS interval, cur.d AS current,
       (SELECT max(f.day) FROM stock_facts f WHERE f.day < cur.d - iv.interval::INTEGER) AS previous
FROM iv, cur
