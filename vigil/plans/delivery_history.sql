SELECT report_id, id, dt, trigger, rank::INTEGER AS rank FROM (
  SELECT report_id, id, dt, lower(trim(trigger)) AS trigger,
    row_number() OVER (PARTITION BY report_id ORDER BY dt DESC, id DESC) AS rank
  FROM delivery_log) WHERE rank <= 100
