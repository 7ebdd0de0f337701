SELECT reference_name, unmatched_value, count(*) AS row_count,
       min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM (
    SELECT 'project_client' AS reference_name, client_name AS unmatched_value, batch_id
    FROM project_feed ANTI JOIN stored_clients USING (client_name)
    UNION ALL SELECT 'employee_department', department, batch_id
    FROM employee_feed ANTI JOIN departments ON department = department_name
    UNION ALL SELECT 'work_employee', pesel, batch_id
    FROM work_feed ANTI JOIN stored_employees USING (pesel)
    UNION ALL SELECT 'work_project', project_name, batch_id
    FROM work_feed ANTI JOIN stored_projects USING (project_name)
) WHERE unmatched_value <> '' GROUP BY ALL
