SELECT task_id, id, dt, rank::INTEGER AS rank FROM (
  SELECT task_id, id, dt, row_number() OVER (PARTITION BY task_id ORDER BY dt DESC, id DESC) AS rank
  FROM robot_messages) WHERE rank <= 100
