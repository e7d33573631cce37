WITH pts AS (SELECT DISTINCT * FROM metric_points),
r AS (SELECT point_id, y, CASE WHEN y IS NULL OR isnan(y) THEN NULL ELSE y::DECIMAL(38,10) END AS d FROM pts)
SELECT point_id,
  CASE WHEN d IS NULL THEN '-'
       WHEN d = trunc(d) THEN d::DECIMAL(38,0)::VARCHAR
       ELSE CASE WHEN right(regexp_replace(round(d, 2)::DECIMAL(38,2)::VARCHAR, '0+$', ''), 1) = '.'
       THEN regexp_replace(round(d, 2)::DECIMAL(38,2)::VARCHAR, '0+$', '') || '0'
       ELSE regexp_replace(round(d, 2)::DECIMAL(38,2)::VARCHAR, '0+$', '') END END AS cell
FROM r
