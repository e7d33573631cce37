WITH c AS (
  SELECT source, err_time::DATE AS day, count(*) AS errors,
    count(*) FILTER (WHERE NOT coalesce(reported, false)) AS unreported
  FROM error_log GROUP BY source, err_time::DATE),
o AS (
  SELECT source, day, count(DISTINCT owner) AS owners FROM (
    SELECT source, err_time::DATE AS day,
      unnest(regexp_extract_all(creator, '[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}')) AS owner
    FROM error_log) GROUP BY source, day)
SELECT c.source, c.day, c.errors, c.unreported, coalesce(o.owners, 0) AS owners
FROM c LEFT JOIN o USING (source, day)
