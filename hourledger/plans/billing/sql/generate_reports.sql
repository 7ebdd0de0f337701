-- uses: months_worked, pay_lines
SELECT report_type, s.year_month, version_name,
       CASE WHEN version_name IS NULL THEN 'There is no schema for the given date!' END
           AS error_message,
       t.* EXCLUDE (month)
FROM (
    SELECT m.*, version_name
    FROM (FROM (SELECT DISTINCT report_type FROM report_versions), months_worked) m
    LEFT JOIN report_versions v ON v.report_type = m.report_type AND from_date <= month
    QUALIFY row_number() OVER (PARTITION BY m.report_type, month ORDER BY from_date DESC) = 1
) s LEFT JOIN (
    SELECT month, (SELECT count(*) FROM stored_projects WHERE end_date >= month) AS projects,
           count(employee_id) AS pay_lines,
           coalesce(sum(hours_worked), 0)::DECIMAL(18, 4) AS hours_worked,
           coalesce(sum(gross), 0)::DECIMAL(18, 2) AS gross,
           coalesce(sum(net), 0)::DECIMAL(18, 2) AS net
    FROM months_worked LEFT JOIN pay_lines USING (month) GROUP BY month
) t ON t.month = s.month AND version_name IS NOT NULL
