WITH facts AS (
  SELECT * FROM stock_facts
  QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY loaded_at DESC) = 1),
latest AS (SELECT * FROM facts WHERE day = (SELECT max(day) FROM stock_facts)),
top3 AS (SELECT *, row_number() OVER (PARTITION BY warehouse ORDER BY amount DESC NULLS LAST, fact_id) AS r FROM latest
         QUALIFY r <= 3),
cards AS (SELECT warehouse, list({'title': item, 'messageURL': link, 'picURL': 'img/' || sku} ORDER BY r) AS cards
          FROM top3 WHERE item IS NOT NULL AND link IS NOT NULL AND sku IS NOT NULL GROUP BY warehouse)
SELECT w.warehouse, c.cards IS NULL AS is_empty,
  CASE WHEN c.cards IS NULL THEN '[empty message]'
       ELSE array_to_string(list_transform(c.cards, lambda x: x.title || ' ' || x.messageURL || ' ' || x.picURL), chr(10)) END AS text
FROM (SELECT DISTINCT warehouse FROM latest) w LEFT JOIN cards c USING (warehouse)
