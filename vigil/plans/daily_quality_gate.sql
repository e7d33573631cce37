SELECT day, count(*) AS n_rows,
  count(*) FILTER (WHERE coalesce(qty = 0, false) OR coalesce(region = '', false)) AS n_failed,
  count(*) > 0 AND count(*) FILTER (WHERE coalesce(qty = 0, false) OR coalesce(region = '', false)) = 0 AS passed
FROM stock_facts GROUP BY day
