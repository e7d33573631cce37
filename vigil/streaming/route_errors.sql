WITH e AS (SELECT * FROM error_log WHERE NOT coalesce(reported, false)),
a AS (SELECT id, err_time, source,
        coalesce(regexp_extract_all(creator, '[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}'), []::VARCHAR[]) AS found FROM e),
d AS (SELECT id, err_time, source, list_filter(found, lambda x, i: list_position(found, x) = i) AS owners FROM a)
SELECT id, unnest(CASE WHEN len(owners) > 0 THEN owners ELSE ['errors@ops.example.invalid'] END) AS recipient, err_time, source FROM d
