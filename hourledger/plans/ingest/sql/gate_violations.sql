-- Every violation of every rule, with the details that the error log would get for it.
-- uses: gate_rules, typed_clients, typed_projects, typed_employees, typed_work
-- uses: client_violations, employee_violations, timesheet_row_violations
-- uses: timesheet_missing_employees, batch_sizes
SELECT feed, batch_id, rule_name, [words || ' in the temporary table!'] AS details
FROM batch_sizes JOIN gate_rules USING (feed) WHERE rows_staged = 0 AND rule_name = 'empty'
UNION ALL
SELECT feed, batch_id, rule_name, [coalesce(detail, '<null>')]
FROM (
    SELECT 'clients' AS feed, batch_id, rule_name, detail
    FROM client_violations WHERE rule_name <> 'duplicate'
    UNION ALL SELECT DISTINCT 'clients', c.batch_id, rule_name, client_name
    FROM client_violations JOIN typed_clients c USING (row_id) WHERE rule_name = 'duplicate'
    UNION ALL SELECT 'clients', batch_id, 'missing_value', client_name
    FROM typed_clients WHERE incomplete

    UNION ALL SELECT 'projects', batch_id, 'unreadable', project_name
    FROM typed_projects WHERE unreadable
    UNION ALL SELECT 'projects', batch_id, 'date_range', project_name
    FROM typed_projects WHERE out_of_range
    UNION ALL SELECT 'projects', batch_id, 'unknown_client', project_name
    FROM typed_projects WHERE client_id IS NULL
    UNION ALL SELECT 'projects', batch_id, 'duplicate', project_name
    FROM typed_projects GROUP BY batch_id, project_name HAVING count(project_name) > 1
    UNION ALL SELECT 'projects', batch_id, 'missing_value', project_name
    FROM typed_projects WHERE incomplete

    UNION ALL SELECT 'employees', batch_id, rule_name, detail
    FROM employee_violations WHERE rule_name <> 'duplicate'
    UNION ALL SELECT DISTINCT 'employees', batch_id, rule_name, detail
    FROM employee_violations WHERE rule_name = 'duplicate'
    UNION ALL SELECT 'employees', batch_id, 'missing_value', pesel
    FROM typed_employees WHERE incomplete

    UNION ALL SELECT 'month_work', batch_id, rule_name, detail FROM timesheet_row_violations
    UNION ALL SELECT 'month_work', batch_id, 'missing_employee', detail
    FROM timesheet_missing_employees
    UNION ALL SELECT 'month_work', batch_id, 'duplicate_day', strftime(day, '%Y-%m-%d') || pesel
    FROM typed_work WHERE day IS NOT NULL GROUP BY batch_id, day, pesel HAVING count(pesel) > 1
)
UNION ALL
SELECT 'month_work', batch_id, 'unreadable',
       [CASE WHEN day_text IS NOT NULL AND day IS NULL THEN 'work_date' END,
        CASE WHEN hours_text IS NOT NULL AND hours IS NULL THEN 'hours_worked' END]
FROM typed_work WHERE unreadable
UNION ALL
SELECT 'month_work', batch_id, 'missing_value',
       [CASE WHEN pesel IS NULL THEN 'pesel' END,
        CASE WHEN day_text IS NULL THEN 'work_date' END,
        CASE WHEN project_name IS NULL THEN 'project_name' END,
        CASE WHEN hours_text IS NULL THEN 'hours_worked' END]
FROM typed_work WHERE incomplete
