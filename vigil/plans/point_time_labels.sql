WITH pts AS (SELECT DISTINCT * FROM metric_points)
SELECT point_id,
  CASE WHEN x_at IS NULL THEN NULL
       WHEN hour(x_at) = 0 AND minute(x_at) = 0 THEN strftime(x_at, '%Y-%m-%d')
       ELSE strftime(x_at, '%Y-%m-%d %H:%M') END AS label
FROM pts
