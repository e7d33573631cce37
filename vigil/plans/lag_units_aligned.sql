WITH s AS (SELECT lag_days, sum(qty) AS v FROM stock_facts WHERE region = 'south' AND lag_days IS NOT NULL GROUP BY lag_days),
n AS (SELECT lag_days, sum(qty) AS v FROM stock_facts WHERE region = 'north' AND lag_days IS NOT NULL GROUP BY lag_days),
a AS (SELECT lag_days, sum(qty) AS v FROM stock_facts WHERE lag_days IS NOT NULL GROUP BY lag_days),
k AS (SELECT lag_days FROM s UNION SELECT lag_days FROM n UNION SELECT lag_days FROM a)
SELECT k.lag_days, s.v::BIGINT AS south, n.v::BIGINT AS north, a.v::BIGINT AS "all"
FROM k LEFT JOIN s USING (lag_days) LEFT JOIN n USING (lag_days) LEFT JOIN a USING (lag_days)
