WITH facts AS (
  SELECT * FROM stock_facts
  QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY loaded_at DESC) = 1),
g AS (SELECT fact_id, amount::DECIMAL(38,10) AS d, trunc(amount::DECIMAL(38,10)) AS t FROM facts),
h AS (SELECT *, abs(d - t) < 0.01 AS snapped, CASE WHEN abs(d - t) < 0.01 THEN t::DECIMAL(38,10) ELSE round(d, 2)::DECIMAL(38,10) END AS v FROM g),
txt AS (
  SELECT fact_id, v, d,
    CASE WHEN abs(v) > 9999 THEN round(v / 10000, 2)::DECIMAL(38,2)::VARCHAR || '万'
         WHEN snapped THEN t::DECIMAL(38,0)::VARCHAR
         ELSE CASE WHEN right(regexp_replace(round(v, 2)::DECIMAL(38,2)::VARCHAR, '0+$', ''), 1) = '.'
       THEN regexp_replace(round(v, 2)::DECIMAL(38,2)::VARCHAR, '0+$', '') || '0'
       ELSE regexp_replace(round(v, 2)::DECIMAL(38,2)::VARCHAR, '0+$', '') END END AS body
  FROM h)
SELECT fact_id, CASE WHEN d IS NULL THEN '' ELSE body END AS plain,
  CASE WHEN d IS NULL THEN '' WHEN v > 0 THEN '+' || body ELSE body END AS signed
FROM txt
