SELECT id, dt::DATE AS batch_id, task_id, dt, robot AS destination,
  trim(coalesce(said, '')) IN ('', '[empty result]') AS is_empty, said AS text, false AS test
FROM robot_messages
