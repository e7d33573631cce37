WITH facts AS (
  SELECT * FROM stock_facts
  QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY loaded_at DESC) = 1),
cur AS (SELECT max(day) AS d FROM stock_facts),
prev AS (SELECT max(day) AS d FROM stock_facts WHERE day < (SELECT d FROM cur)),
two AS (SELECT * FROM facts WHERE day IN ((SELECT d FROM cur), (SELECT d FROM prev))),
p AS (SELECT region, sum(coalesce(amount, 0)) AS previous FROM two WHERE day = (SELECT d FROM prev) AND region IS NOT NULL GROUP BY region),
c AS (SELECT region, sum(coalesce(amount, 0)) AS current FROM two WHERE day = (SELECT d FROM cur) AND region IS NOT NULL GROUP BY region),
diff AS (SELECT p.region, p.previous, c.current, c.current - p.previous AS change,
           CASE WHEN p.previous = 0 THEN NULL ELSE (c.current - p.previous)::DOUBLE / p.previous::DOUBLE END AS ratio
         FROM p JOIN c USING (region)),
b AS (SELECT *, CASE WHEN ratio IS NULL THEN NULL WHEN ratio >= 0.05 THEN 'increase'
                     WHEN ratio <= -0.05 THEN 'decrease' ELSE 'normal' END AS bucket FROM diff),
ranked AS (SELECT *, row_number() OVER (PARTITION BY bucket ORDER BY CASE WHEN bucket = 'decrease' THEN change ELSE -change END, region) AS rank
           FROM b WHERE bucket IS NOT NULL),
parents AS (SELECT region, bucket = 'increase' OR (bucket = 'normal' AND change >= 0) AS rising FROM ranked WHERE rank <= 3),
pf AS (SELECT region, item, sum(coalesce(amount, 0)) AS amt FROM two WHERE day = (SELECT d FROM prev) GROUP BY region, item),
cf AS (SELECT region, item, sum(coalesce(amount, 0)) AS amt FROM two WHERE day = (SELECT d FROM cur) GROUP BY region, item),
kids AS (
  SELECT pa.region, cf.item, coalesce(pf.amt, 0) AS previous, cf.amt AS current, pa.rising
  FROM parents pa JOIN cf USING (region) LEFT JOIN pf ON pf.region = cf.region AND pf.item = cf.item WHERE pa.rising
  UNION ALL
  SELECT pa.region, pf.item, pf.amt, coalesce(cf.amt, 0), pa.rising
  FROM parents pa JOIN pf USING (region) LEFT JOIN cf ON cf.region = pf.region AND cf.item = pf.item WHERE NOT pa.rising),
kr AS (SELECT *, current - previous AS change,
         row_number() OVER (PARTITION BY region ORDER BY CASE WHEN rising THEN -(current - previous) ELSE current - previous END,
                            item ASC NULLS LAST) AS rank FROM kids),
tot AS (SELECT coalesce(sum(coalesce(amount, 0)) FILTER (WHERE day = (SELECT d FROM prev)), 0) AS previous,
               coalesce(sum(coalesce(amount, 0)) FILTER (WHERE day = (SELECT d FROM cur)), 0) AS current FROM two),
stacked AS (
  SELECT 'total' AS section, NULL AS parent, NULL AS key, previous, current, current - previous AS change, 1 AS rank FROM tot
  UNION ALL
  SELECT 'movers', NULL, region, previous, current, change,
         row_number() OVER (ORDER BY abs(change) DESC, region) FROM diff QUALIFY row_number() OVER (ORDER BY abs(change) DESC, region) <= 10
  UNION ALL
  SELECT bucket, NULL, region, previous, current, change, rank FROM ranked
  UNION ALL
  SELECT 'detail', region, item, previous, current, change, rank FROM kr WHERE rank <= 5)
SELECT section, parent::VARCHAR AS parent, key::VARCHAR AS key, previous::DECIMAL(38,2) AS previous,
  current::DECIMAL(38,2) AS current, change::DECIMAL(38,2) AS change,
  CASE WHEN previous = 0 THEN NULL ELSE change::DOUBLE / previous::DOUBLE END AS ratio, rank::INTEGER AS rank
FROM stacked
