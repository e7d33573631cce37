WITH c AS (
  SELECT id,
    coalesce(CASE WHEN json_valid(info) THEN json_type(info) = 'OBJECT' END, false) AS info_ok,
    coalesce(builder_name IN ('two_date_diff', 'lines', 'multi_lines', 'simple', 'tables'), false) AS template_ok,
    coalesce(regexp_extract_all(receiver, '[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}'), []::VARCHAR[]) AS receivers
  FROM report_defs)
SELECT id, info_ok, template_ok, receivers, info_ok AND template_ok AND len(receivers) > 0 AS valid FROM c
