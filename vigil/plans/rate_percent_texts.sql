WITH pts AS (SELECT DISTINCT * FROM metric_points),
r AS (SELECT point_id, y, CASE WHEN y IS NULL OR isnan(y) THEN NULL
        ELSE round(y::DECIMAL(38,10) * 100, 2)::DECIMAL(38,2)::VARCHAR || '%' END AS body
      FROM pts WHERE starts_with(metric, 'return_rate.') OR starts_with(metric, 'fill_rate.'))
SELECT point_id, coalesce(body, '') AS unsigned,
  CASE WHEN body IS NULL THEN '' WHEN y > 0 THEN '+' || body ELSE body END AS signed
FROM r
