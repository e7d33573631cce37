SELECT warehouse, (length(warehouse) + length(regexp_replace(warehouse, '[\x00-\x7F]', '', 'g')))::INTEGER AS width
FROM (SELECT DISTINCT warehouse FROM stock_facts)
