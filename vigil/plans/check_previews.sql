WITH c AS (SELECT DISTINCT * FROM task_checks WHERE row_count > 0),
r AS (SELECT task_id, check_id, row_number() OVER (PARTITION BY task_id ORDER BY ts DESC, check_id DESC) AS rank,
        count(*) OVER (PARTITION BY task_id) AS total FROM c)
SELECT task_id, check_id, rank::INTEGER AS rank, total FROM r WHERE rank <= 10
