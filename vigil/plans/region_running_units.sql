WITH rows AS (SELECT region, lag_days, qty FROM stock_facts WHERE region IS NOT NULL AND lag_days IS NOT NULL),
grid AS (SELECT r.region, l.lag_days FROM (SELECT DISTINCT region FROM rows) r, (SELECT DISTINCT lag_days FROM rows) l)
SELECT g.region, g.lag_days,
  (SELECT sum(qty) FROM rows WHERE rows.region = g.region AND rows.lag_days <= g.lag_days)::BIGINT AS running
FROM grid g
