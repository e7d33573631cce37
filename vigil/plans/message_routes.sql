WITH parts AS (
  SELECT id, unnest(list_filter(list_transform(regexp_split_to_array(robot, '[,，]'), lambda x: trim(x)), lambda x: x <> '')) AS destination
  FROM robot_messages),
d AS (SELECT DISTINCT id, destination FROM parts)
SELECT d.id, d.destination, CASE WHEN n.name IS NULL THEN 404 ELSE 0 END AS code
FROM d LEFT JOIN destinations n ON n.name = d.destination
