WITH facts AS (
  SELECT * FROM stock_facts
  QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY loaded_at DESC) = 1),
rows AS (SELECT * FROM facts WHERE lag_days IS NOT NULL),
series AS (SELECT * FROM (VALUES ('south'), ('north'), ('all')) t(series)),
lags AS (SELECT DISTINCT lag_days FROM rows),
vals AS (
  SELECT l.lag_days, s.series,
    (SELECT sum(qty) FROM rows r WHERE r.lag_days = l.lag_days
       AND (s.series = 'all' OR r.region = s.series))::BIGINT AS value
  FROM lags l, series s),
totals AS (SELECT series, sum(value) AS total FROM vals GROUP BY series)
SELECT v.lag_days, v.series, v.value,
  coalesce((SELECT sum(w.value::DOUBLE / nullif(t.total, 0)) FROM vals w
            WHERE w.series = v.series AND w.lag_days <= v.lag_days), 0) AS display
FROM vals v JOIN totals t USING (series)
