WITH facts AS (
  SELECT * FROM stock_facts
  QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY loaded_at DESC) = 1)
SELECT fact_id,
  replace(replace(replace(replace(replace(coalesce(note, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
          '"', '&quot;'), '''', '&apos;') AS html
FROM facts
