SELECT key_name, list_min(ids) AS first_id, list_max(ids) AS last_id, len(ids) AS row_count
FROM (
    SELECT 'client_load' AS key_name, list(client_id) AS ids
    FROM stored_clients GROUP BY nip, client_name
    UNION ALL SELECT 'client_lookup', list(client_id) FROM stored_clients GROUP BY client_name
    UNION ALL SELECT 'project_load', list(project_id)
    FROM stored_projects GROUP BY project_name, client_id
    UNION ALL SELECT 'project_lookup', list(project_id) FROM stored_projects GROUP BY project_name
    UNION ALL SELECT 'employee_load', list(employee_id)
    FROM stored_employees GROUP BY pesel, first_name, last_name
    UNION ALL SELECT 'employee_lookup', list(employee_id) FROM stored_employees GROUP BY pesel
    UNION ALL SELECT 'work_load', list(work_id)
    FROM stored_work GROUP BY employee_id, work_date, project_id
) WHERE len(ids) > 1
