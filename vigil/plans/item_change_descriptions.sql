WITH facts AS (
  SELECT * FROM stock_facts
  QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY loaded_at DESC) = 1),
cur AS (SELECT max(day) AS d FROM stock_facts),
prev AS (SELECT max(day) AS d FROM stock_facts WHERE day < (SELECT d FROM cur)),
p AS (SELECT warehouse, sum(coalesce(amount, 0)) AS previous FROM facts
      WHERE day = (SELECT d FROM prev) GROUP BY warehouse),
c AS (SELECT warehouse, sum(coalesce(amount, 0)) AS current FROM facts
      WHERE day = (SELECT d FROM cur) GROUP BY warehouse),
diff AS (
  SELECT p.warehouse, p.previous, c.current, c.current - p.previous AS change,
         CASE WHEN p.previous = 0 THEN NULL
              ELSE (c.current - p.previous)::DOUBLE / p.previous::DOUBLE END AS ratio
  FROM p JOIN c ON p.warehouse = c.warehouse),
buckets AS (
  SELECT *,
    CASE WHEN ratio IS NULL THEN NULL WHEN ratio >= 0.25 THEN 'increase'
         WHEN ratio <= -0.25 THEN 'decrease' ELSE 'normal' END AS bucket_ratio,
    CASE WHEN change >= 500 THEN 'increase' WHEN change <= -500 THEN 'decrease'
         ELSE 'normal' END AS bucket_amount
  FROM diff),
parents AS (
  SELECT warehouse, (bucket_ratio = 'increase' OR (bucket_ratio = 'normal' AND change >= 0)) AS rising
  FROM buckets WHERE bucket_ratio IS NOT NULL),
pf AS (SELECT item, sum(coalesce(amount, 0)) AS amt, max(link) AS link, warehouse FROM facts
       WHERE day = (SELECT d FROM prev) GROUP BY warehouse, item),
cf AS (SELECT item, sum(coalesce(amount, 0)) AS amt, max(link) AS link, warehouse FROM facts
       WHERE day = (SELECT d FROM cur) GROUP BY warehouse, item),
rising_children AS (
  SELECT pa.warehouse, cf.item, coalesce(pf.amt, 0) AS previous, cf.amt AS current, cf.link, pa.rising
  FROM parents pa JOIN cf ON cf.warehouse = pa.warehouse
  LEFT JOIN pf ON pf.warehouse = cf.warehouse AND pf.item = cf.item
  WHERE pa.rising),
falling_children AS (
  SELECT pa.warehouse, pf.item, pf.amt AS previous, coalesce(cf.amt, 0) AS current, pf.link, pa.rising
  FROM parents pa JOIN pf ON pf.warehouse = pa.warehouse
  LEFT JOIN cf ON cf.warehouse = pf.warehouse AND cf.item = pf.item
  WHERE NOT pa.rising),
drilled AS (
  SELECT *, current - previous AS change FROM rising_children
  UNION ALL
  SELECT *, current - previous AS change FROM falling_children)
,
lines AS (
  SELECT warehouse, item, link,
    replace(replace(replace(replace(replace(coalesce(item, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&apos;') || ': ' || (CASE WHEN previous IS NULL THEN '' ELSE (CASE WHEN abs((CASE WHEN (abs(previous::DECIMAL(38,10) - trunc(previous::DECIMAL(38,10))) < 0.01) THEN trunc(previous::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(previous::DECIMAL(38,10), 2)::DECIMAL(38,10) END)) > 9999 THEN round((CASE WHEN (abs(previous::DECIMAL(38,10) - trunc(previous::DECIMAL(38,10))) < 0.01) THEN trunc(previous::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(previous::DECIMAL(38,10), 2)::DECIMAL(38,10) END) / 10000, 2)::DECIMAL(38,2)::VARCHAR || '万' WHEN (abs(previous::DECIMAL(38,10) - trunc(previous::DECIMAL(38,10))) < 0.01) THEN trunc(previous::DECIMAL(38,10))::DECIMAL(38,0)::VARCHAR ELSE (CASE WHEN right(regexp_replace(round((CASE WHEN (abs(previous::DECIMAL(38,10) - trunc(previous::DECIMAL(38,10))) < 0.01) THEN trunc(previous::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(previous::DECIMAL(38,10), 2)::DECIMAL(38,10) END), 2)::DECIMAL(38,2)::VARCHAR, '0+$', ''), 1) = '.' THEN regexp_replace(round((CASE WHEN (abs(previous::DECIMAL(38,10) - trunc(previous::DECIMAL(38,10))) < 0.01) THEN trunc(previous::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(previous::DECIMAL(38,10), 2)::DECIMAL(38,10) END), 2)::DECIMAL(38,2)::VARCHAR, '0+$', '') || '0' ELSE regexp_replace(round((CASE WHEN (abs(previous::DECIMAL(38,10) - trunc(previous::DECIMAL(38,10))) < 0.01) THEN trunc(previous::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(previous::DECIMAL(38,10), 2)::DECIMAL(38,10) END), 2)::DECIMAL(38,2)::VARCHAR, '0+$', '') END) END) END) || ' -> ' || (CASE WHEN current IS NULL THEN '' ELSE (CASE WHEN abs((CASE WHEN (abs(current::DECIMAL(38,10) - trunc(current::DECIMAL(38,10))) < 0.01) THEN trunc(current::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(current::DECIMAL(38,10), 2)::DECIMAL(38,10) END)) > 9999 THEN round((CASE WHEN (abs(current::DECIMAL(38,10) - trunc(current::DECIMAL(38,10))) < 0.01) THEN trunc(current::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(current::DECIMAL(38,10), 2)::DECIMAL(38,10) END) / 10000, 2)::DECIMAL(38,2)::VARCHAR || '万' WHEN (abs(current::DECIMAL(38,10) - trunc(current::DECIMAL(38,10))) < 0.01) THEN trunc(current::DECIMAL(38,10))::DECIMAL(38,0)::VARCHAR ELSE (CASE WHEN right(regexp_replace(round((CASE WHEN (abs(current::DECIMAL(38,10) - trunc(current::DECIMAL(38,10))) < 0.01) THEN trunc(current::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(current::DECIMAL(38,10), 2)::DECIMAL(38,10) END), 2)::DECIMAL(38,2)::VARCHAR, '0+$', ''), 1) = '.' THEN regexp_replace(round((CASE WHEN (abs(current::DECIMAL(38,10) - trunc(current::DECIMAL(38,10))) < 0.01) THEN trunc(current::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(current::DECIMAL(38,10), 2)::DECIMAL(38,10) END), 2)::DECIMAL(38,2)::VARCHAR, '0+$', '') || '0' ELSE regexp_replace(round((CASE WHEN (abs(current::DECIMAL(38,10) - trunc(current::DECIMAL(38,10))) < 0.01) THEN trunc(current::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(current::DECIMAL(38,10), 2)::DECIMAL(38,10) END), 2)::DECIMAL(38,2)::VARCHAR, '0+$', '') END) END) END) || ' ( ' || (CASE WHEN change IS NULL THEN '' WHEN (CASE WHEN (abs(change::DECIMAL(38,10) - trunc(change::DECIMAL(38,10))) < 0.01) THEN trunc(change::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(change::DECIMAL(38,10), 2)::DECIMAL(38,10) END) > 0 THEN '+' || (CASE WHEN abs((CASE WHEN (abs(change::DECIMAL(38,10) - trunc(change::DECIMAL(38,10))) < 0.01) THEN trunc(change::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(change::DECIMAL(38,10), 2)::DECIMAL(38,10) END)) > 9999 THEN round((CASE WHEN (abs(change::DECIMAL(38,10) - trunc(change::DECIMAL(38,10))) < 0.01) THEN trunc(change::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(change::DECIMAL(38,10), 2)::DECIMAL(38,10) END) / 10000, 2)::DECIMAL(38,2)::VARCHAR || '万' WHEN (abs(change::DECIMAL(38,10) - trunc(change::DECIMAL(38,10))) < 0.01) THEN trunc(change::DECIMAL(38,10))::DECIMAL(38,0)::VARCHAR ELSE (CASE WHEN right(regexp_replace(round((CASE WHEN (abs(change::DECIMAL(38,10) - trunc(change::DECIMAL(38,10))) < 0.01) THEN trunc(change::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(change::DECIMAL(38,10), 2)::DECIMAL(38,10) END), 2)::DECIMAL(38,2)::VARCHAR, '0+$', ''), 1) = '.' THEN regexp_replace(round((CASE WHEN (abs(change::DECIMAL(38,10) - trunc(change::DECIMAL(38,10))) < 0.01) THEN trunc(change::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(change::DECIMAL(38,10), 2)::DECIMAL(38,10) END), 2)::DECIMAL(38,2)::VARCHAR, '0+$', '') || '0' ELSE regexp_replace(round((CASE WHEN (abs(change::DECIMAL(38,10) - trunc(change::DECIMAL(38,10))) < 0.01) THEN trunc(change::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(change::DECIMAL(38,10), 2)::DECIMAL(38,10) END), 2)::DECIMAL(38,2)::VARCHAR, '0+$', '') END) END) ELSE (CASE WHEN abs((CASE WHEN (abs(change::DECIMAL(38,10) - trunc(change::DECIMAL(38,10))) < 0.01) THEN trunc(change::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(change::DECIMAL(38,10), 2)::DECIMAL(38,10) END)) > 9999 THEN round((CASE WHEN (abs(change::DECIMAL(38,10) - trunc(change::DECIMAL(38,10))) < 0.01) THEN trunc(change::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(change::DECIMAL(38,10), 2)::DECIMAL(38,10) END) / 10000, 2)::DECIMAL(38,2)::VARCHAR || '万' WHEN (abs(change::DECIMAL(38,10) - trunc(change::DECIMAL(38,10))) < 0.01) THEN trunc(change::DECIMAL(38,10))::DECIMAL(38,0)::VARCHAR ELSE (CASE WHEN right(regexp_replace(round((CASE WHEN (abs(change::DECIMAL(38,10) - trunc(change::DECIMAL(38,10))) < 0.01) THEN trunc(change::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(change::DECIMAL(38,10), 2)::DECIMAL(38,10) END), 2)::DECIMAL(38,2)::VARCHAR, '0+$', ''), 1) = '.' THEN regexp_replace(round((CASE WHEN (abs(change::DECIMAL(38,10) - trunc(change::DECIMAL(38,10))) < 0.01) THEN trunc(change::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(change::DECIMAL(38,10), 2)::DECIMAL(38,10) END), 2)::DECIMAL(38,2)::VARCHAR, '0+$', '') || '0' ELSE regexp_replace(round((CASE WHEN (abs(change::DECIMAL(38,10) - trunc(change::DECIMAL(38,10))) < 0.01) THEN trunc(change::DECIMAL(38,10))::DECIMAL(38,10) ELSE round(change::DECIMAL(38,10), 2)::DECIMAL(38,10) END), 2)::DECIMAL(38,2)::VARCHAR, '0+$', '') END) END) END) || ', ' || (CASE WHEN ratio IS NULL THEN '' WHEN ratio > 0 THEN '+' || round(ratio::DECIMAL(38,10) * 100, 2)::DECIMAL(38,2)::VARCHAR || '%' ELSE round(ratio::DECIMAL(38,10) * 100, 2)::DECIMAL(38,2)::VARCHAR || '%' END) || ' )' AS text
  FROM (SELECT *, CASE WHEN previous = 0 THEN NULL ELSE change::DOUBLE / previous::DOUBLE END AS ratio FROM drilled))
SELECT warehouse, item,
  CASE WHEN link IS NULL THEN text ELSE '<a href="https://portal.example.invalid/' || link || '">' || text || '</a>' END AS description
FROM lines
