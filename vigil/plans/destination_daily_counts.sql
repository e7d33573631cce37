WITH parts AS (
  SELECT id, dt, said, unnest(list_filter(list_transform(regexp_split_to_array(robot, '[,，]'), lambda x: trim(x)), lambda x: x <> '')) AS destination
  FROM robot_messages),
d AS (SELECT DISTINCT id, dt, said, destination FROM parts)
SELECT destination, dt::DATE AS day, count(*) AS messages,
  count(*) FILTER (WHERE trim(coalesce(said, '')) IN ('', '[empty result]')) AS empty_messages,
  destination IN (SELECT name FROM destinations) AS known
FROM d GROUP BY destination, dt::DATE
