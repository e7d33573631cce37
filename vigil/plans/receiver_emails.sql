SELECT id, coalesce(regexp_extract_all(receiver, '[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}'), []::VARCHAR[]) AS emails
FROM report_defs
