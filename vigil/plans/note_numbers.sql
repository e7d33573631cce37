WITH tokens AS (
  SELECT DISTINCT unnest(string_split(note, ' ')) AS token FROM stock_facts WHERE note IS NOT NULL),
t AS (SELECT token FROM tokens WHERE token <> '')
SELECT token,
  CASE WHEN regexp_full_match(token, '[+-]?[0-9]+(\.[0-9]+)?') THEN token::DOUBLE
       WHEN NOT regexp_full_match(right(token, 1), '[0-9]')
            AND regexp_full_match(left(token, length(token) - 1), '[+-]?[0-9]+(\.[0-9]+)?')
       THEN left(token, length(token) - 1)::DOUBLE END AS number
FROM t
