WITH checks AS (SELECT DISTINCT * FROM task_checks)
SELECT check_id, task_id, ts FROM checks
WHERE ts::TIME >= TIME '06:00:00' AND ts::TIME < TIME '23:00:00'
