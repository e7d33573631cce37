WITH facts AS (
  SELECT * FROM stock_facts
  QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY loaded_at DESC) = 1),
cur AS (SELECT max(day) AS d FROM stock_facts),
prev AS (SELECT max(day) AS d FROM stock_facts WHERE day < (SELECT d FROM cur)),
p AS (SELECT region, sum(coalesce(amount, 0)) AS previous FROM facts
      WHERE day = (SELECT d FROM prev) AND region IS NOT NULL GROUP BY region),
c AS (SELECT region, sum(coalesce(amount, 0)) AS current FROM facts
      WHERE day = (SELECT d FROM cur) AND region IS NOT NULL GROUP BY region),
diff AS (SELECT p.region, p.previous, c.current, c.current - p.previous AS change,
           CASE WHEN p.previous = 0 THEN NULL ELSE (c.current - p.previous)::DOUBLE / p.previous::DOUBLE END AS ratio
         FROM p JOIN c USING (region)),
moved AS (SELECT *, CASE WHEN ratio >= 0.05 THEN 'increase' WHEN ratio <= -0.05 THEN 'decrease' END AS bucket
          FROM diff WHERE ratio IS NOT NULL AND (ratio >= 0.05 OR ratio <= -0.05))
SELECT region, bucket,
  region || ': ' || (CASE WHEN previous IS NULL THEN '' ELSE (CASE WHEN abs((CASE WHEN (abs(previous::DECIMAL(38,10) - trunc(previous::DECIMAL(38,10))) < 0.01) THEN trunc(previous::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(previous::DECIMAL(38,10), 2)::DECIMAL(38,10) END)) > 9999 THEN round((CASE WHEN (abs(previous::DECIMAL(38,10) - trunc(previous::DECIMAL(38,10))) < 0.01) THEN trunc(previous::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(previous::DECIMAL(38,10), 2)::DECIMAL(38,10) END) / 10000, 2)::DECIMAL(38,2)::VARCHAR || '万' WHEN (abs(previous::DECIMAL(38,10) - trunc(previous::DECIMAL(38,10))) < 0.01) THEN trunc(previous::DECIMAL(38,10))::DECIMAL(38,0)::VARCHAR ELSE (CASE WHEN right(regexp_replace(round((CASE WHEN (abs(previous::DECIMAL(38,10) - trunc(previous::DECIMAL(38,10))) < 0.01) THEN trunc(previous::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(previous::DECIMAL(38,10), 2)::DECIMAL(38,10) END), 2)::DECIMAL(38,2)::VARCHAR, '0+$', ''), 1) = '.' THEN regexp_replace(round((CASE WHEN (abs(previous::DECIMAL(38,10) - trunc(previous::DECIMAL(38,10))) < 0.01) THEN trunc(previous::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(previous::DECIMAL(38,10), 2)::DECIMAL(38,10) END), 2)::DECIMAL(38,2)::VARCHAR, '0+$', '') || '0' ELSE regexp_replace(round((CASE WHEN (abs(previous::DECIMAL(38,10) - trunc(previous::DECIMAL(38,10))) < 0.01) THEN trunc(previous::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(previous::DECIMAL(38,10), 2)::DECIMAL(38,10) END), 2)::DECIMAL(38,2)::VARCHAR, '0+$', '') END) END) END) || ' -> ' || (CASE WHEN current IS NULL THEN '' ELSE (CASE WHEN abs((CASE WHEN (abs(current::DECIMAL(38,10) - trunc(current::DECIMAL(38,10))) < 0.01) THEN trunc(current::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(current::DECIMAL(38,10), 2)::DECIMAL(38,10) END)) > 9999 THEN round((CASE WHEN (abs(current::DECIMAL(38,10) - trunc(current::DECIMAL(38,10))) < 0.01) THEN trunc(current::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(current::DECIMAL(38,10), 2)::DECIMAL(38,10) END) / 10000, 2)::DECIMAL(38,2)::VARCHAR || '万' WHEN (abs(current::DECIMAL(38,10) - trunc(current::DECIMAL(38,10))) < 0.01) THEN trunc(current::DECIMAL(38,10))::DECIMAL(38,0)::VARCHAR ELSE (CASE WHEN right(regexp_replace(round((CASE WHEN (abs(current::DECIMAL(38,10) - trunc(current::DECIMAL(38,10))) < 0.01) THEN trunc(current::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(current::DECIMAL(38,10), 2)::DECIMAL(38,10) END), 2)::DECIMAL(38,2)::VARCHAR, '0+$', ''), 1) = '.' THEN regexp_replace(round((CASE WHEN (abs(current::DECIMAL(38,10) - trunc(current::DECIMAL(38,10))) < 0.01) THEN trunc(current::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(current::DECIMAL(38,10), 2)::DECIMAL(38,10) END), 2)::DECIMAL(38,2)::VARCHAR, '0+$', '') || '0' ELSE regexp_replace(round((CASE WHEN (abs(current::DECIMAL(38,10) - trunc(current::DECIMAL(38,10))) < 0.01) THEN trunc(current::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(current::DECIMAL(38,10), 2)::DECIMAL(38,10) END), 2)::DECIMAL(38,2)::VARCHAR, '0+$', '') END) END) END) || ' ( ' || (CASE WHEN change IS NULL THEN '' WHEN (CASE WHEN (abs(change::DECIMAL(38,10) - trunc(change::DECIMAL(38,10))) < 0.01) THEN trunc(change::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(change::DECIMAL(38,10), 2)::DECIMAL(38,10) END) > 0 THEN '+' || (CASE WHEN abs((CASE WHEN (abs(change::DECIMAL(38,10) - trunc(change::DECIMAL(38,10))) < 0.01) THEN trunc(change::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(change::DECIMAL(38,10), 2)::DECIMAL(38,10) END)) > 9999 THEN round((CASE WHEN (abs(change::DECIMAL(38,10) - trunc(change::DECIMAL(38,10))) < 0.01) THEN trunc(change::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(change::DECIMAL(38,10), 2)::DECIMAL(38,10) END) / 10000, 2)::DECIMAL(38,2)::VARCHAR || '万' WHEN (abs(change::DECIMAL(38,10) - trunc(change::DECIMAL(38,10))) < 0.01) THEN trunc(change::DECIMAL(38,10))::DECIMAL(38,0)::VARCHAR ELSE (CASE WHEN right(regexp_replace(round((CASE WHEN (abs(change::DECIMAL(38,10) - trunc(change::DECIMAL(38,10))) < 0.01) THEN trunc(change::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(change::DECIMAL(38,10), 2)::DECIMAL(38,10) END), 2)::DECIMAL(38,2)::VARCHAR, '0+$', ''), 1) = '.' THEN regexp_replace(round((CASE WHEN (abs(change::DECIMAL(38,10) - trunc(change::DECIMAL(38,10))) < 0.01) THEN trunc(change::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(change::DECIMAL(38,10), 2)::DECIMAL(38,10) END), 2)::DECIMAL(38,2)::VARCHAR, '0+$', '') || '0' ELSE regexp_replace(round((CASE WHEN (abs(change::DECIMAL(38,10) - trunc(change::DECIMAL(38,10))) < 0.01) THEN trunc(change::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(change::DECIMAL(38,10), 2)::DECIMAL(38,10) END), 2)::DECIMAL(38,2)::VARCHAR, '0+$', '') END) END) ELSE (CASE WHEN abs((CASE WHEN (abs(change::DECIMAL(38,10) - trunc(change::DECIMAL(38,10))) < 0.01) THEN trunc(change::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(change::DECIMAL(38,10), 2)::DECIMAL(38,10) END)) > 9999 THEN round((CASE WHEN (abs(change::DECIMAL(38,10) - trunc(change::DECIMAL(38,10))) < 0.01) THEN trunc(change::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(change::DECIMAL(38,10), 2)::DECIMAL(38,10) END) / 10000, 2)::DECIMAL(38,2)::VARCHAR || '万' WHEN (abs(change::DECIMAL(38,10) - trunc(change::DECIMAL(38,10))) < 0.01) THEN trunc(change::DECIMAL(38,10))::DECIMAL(38,0)::VARCHAR ELSE (CASE WHEN right(regexp_replace(round((CASE WHEN (abs(change::DECIMAL(38,10) - trunc(change::DECIMAL(38,10))) < 0.01) THEN trunc(change::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(change::DECIMAL(38,10), 2)::DECIMAL(38,10) END), 2)::DECIMAL(38,2)::VARCHAR, '0+$', ''), 1) = '.' THEN regexp_replace(round((CASE WHEN (abs(change::DECIMAL(38,10) - trunc(change::DECIMAL(38,10))) < 0.01) THEN trunc(change::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(change::DECIMAL(38,10), 2)::DECIMAL(38,10) END), 2)::DECIMAL(38,2)::VARCHAR, '0+$', '') || '0' ELSE regexp_replace(round((CASE WHEN (abs(change::DECIMAL(38,10) - trunc(change::DECIMAL(38,10))) < 0.01) THEN trunc(change::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(change::DECIMAL(38,10), 2)::DECIMAL(38,10) END), 2)::DECIMAL(38,2)::VARCHAR, '0+$', '') END) END) END) || ', ' || (CASE WHEN ratio IS NULL THEN '' WHEN ratio > 0 THEN '+' || round(ratio::DECIMAL(38,10) * 100, 2)::DECIMAL(38,2)::VARCHAR || '%' ELSE round(ratio::DECIMAL(38,10) * 100, 2)::DECIMAL(38,2)::VARCHAR || '%' END) || ' )' AS line,
  'ops' AS destination,
  CASE WHEN EXISTS (SELECT 1 FROM destinations WHERE name = 'ops') THEN 0 ELSE 404 END AS code
FROM moved
