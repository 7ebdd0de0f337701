SELECT 'departments' AS lookup_table, department_name AS entry_name, NULL::DATE AS from_date,
       NULL::VARCHAR AS version_name, false AS seeded
FROM departments
UNION ALL
SELECT 'departments', department_name, NULL, NULL, true
FROM (VALUES ('HR'), ('Development'), ('Finance'), ('Marketing'), ('Sales'), ('Management'))
    AS seeds (department_name)
ANTI JOIN departments USING (department_name)
UNION ALL
SELECT 'report_versions', report_type, from_date, version_name, false FROM report_versions
UNION ALL
SELECT 'report_versions', report_type, from_date, version_name, true
FROM (VALUES ('standard', DATE '2022-04-01', 'standard_month_raport0'),
             ('standard', DATE '2023-04-01', 'standard_month_raport1'),
             ('standard', DATE '2024-04-01', 'standard_month_raport2'))
    AS seeds (report_type, from_date, version_name)
ANTI JOIN report_versions USING (report_type, from_date)
