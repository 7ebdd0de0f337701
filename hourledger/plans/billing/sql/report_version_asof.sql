SELECT d.report_type, work_date, from_date, version_name, entries
FROM (FROM (SELECT DISTINCT report_type FROM report_versions),
           (SELECT work_date, count(*) AS entries FROM stored_work GROUP BY ALL)) d
LEFT JOIN report_versions v ON v.report_type = d.report_type AND from_date <= work_date
QUALIFY row_number() OVER (PARTITION BY d.report_type, work_date ORDER BY from_date DESC) = 1
