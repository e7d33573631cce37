WITH checks AS (SELECT DISTINCT * FROM task_checks)
SELECT check_id, (hour(ts) * 3600 + minute(ts) * 60 + second(ts))::INTEGER AS second_of_day,
  floor(epoch(ts))::BIGINT AS epoch, dayofmonth(ts)::INTEGER AS day_of_month,
  isodow(ts)::INTEGER AS iso_weekday, strftime(ts, '%H:%M') AS hhmm
FROM checks
