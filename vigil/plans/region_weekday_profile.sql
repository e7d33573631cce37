WITH facts AS (
  SELECT * FROM stock_facts QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY loaded_at DESC) = 1),
daily AS (SELECT region, day, sum(coalesce(amount, 0)) AS total FROM facts WHERE region IS NOT NULL GROUP BY ALL),
overall AS (SELECT region, avg(total::DOUBLE) AS mean, sum(total) AS total FROM daily GROUP BY region)
SELECT region AS section, isodow(day)::INTEGER AS weekday, count(*) AS days, avg(d.total::DOUBLE) AS mean,
  CASE WHEN any_value(o.total) <> 0 THEN avg(d.total::DOUBLE) / any_value(o.mean) END AS relative
FROM daily d JOIN overall o USING (region) GROUP BY region, isodow(day)
