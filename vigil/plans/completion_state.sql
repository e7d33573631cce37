WITH first_send AS (
  SELECT report_id, min(dt) AS first FROM delivery_log
  WHERE lower(trim(trigger)) = 'sys' AND dt::DATE = DATE '2025-06-30' GROUP BY report_id)
SELECT r.id, (hour(f.first) * 3600 + minute(f.first) * 60 + second(f.first))::INTEGER AS complete_time
FROM report_defs r LEFT JOIN first_send f ON f.report_id = r.id
