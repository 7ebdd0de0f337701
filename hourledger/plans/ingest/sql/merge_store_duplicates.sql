WITH c AS (
    SELECT client_id AS id, min(client_id) OVER (PARTITION BY nip, client_name) AS kept
    FROM stored_clients
), p AS (
    SELECT project_id AS id,
           min(project_id) OVER (PARTITION BY project_name, coalesce(c.kept, client_id)) AS kept
    FROM stored_projects LEFT JOIN c ON c.id = client_id
), e AS (
    SELECT employee_id AS id, max(employee_id) OVER (PARTITION BY pesel, salary_per_hour) AS kept
    FROM stored_employees
), w AS (
    SELECT work_id AS id, min(work_id) OVER (
        PARTITION BY coalesce(e.kept, employee_id), work_date, coalesce(p.kept, project_id),
                     hours_worked
    ) AS kept
    FROM stored_work LEFT JOIN e ON e.id = employee_id LEFT JOIN p ON p.id = project_id
)
SELECT table_name, id AS removed_id, kept AS kept_id, moved::BIGINT AS references_moved
FROM (
    SELECT 'stored_clients' AS table_name, *,
           (SELECT count(*) FROM stored_projects WHERE client_id = id) AS moved FROM c
    UNION ALL
    SELECT 'stored_projects', *, (SELECT count(*) FROM stored_work WHERE project_id = id) FROM p
    UNION ALL
    SELECT 'stored_employees', *, (SELECT count(*) FROM stored_work WHERE employee_id = id) FROM e
    UNION ALL SELECT 'stored_work', *, 0 FROM w
)
WHERE id <> kept
