WITH facts AS (
  SELECT * FROM stock_facts
  QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY loaded_at DESC) = 1),
t AS (SELECT day, region, sum(coalesce(amount, 0))::DECIMAL(38,2) AS total FROM facts WHERE region IS NOT NULL GROUP BY day, region)
SELECT t.day, t.region, t.total, (t.total - b.total)::DECIMAL(38,2) AS change
FROM t LEFT JOIN t b ON b.region = t.region AND b.day = t.day - 1
