SELECT strftime(work_date, '%Y%m') AS year_month,
       sum(hours_worked)::DECIMAL(18, 4) AS recorded_hours,
       coalesce(sum(hours_worked) FILTER (fate = 'billed'), 0)::DECIMAL(18, 4) AS billed_hours,
       coalesce(sum(hours_worked) FILTER (fate = 'dropped'), 0)::DECIMAL(18, 4) AS dropped_hours,
       coalesce(sum(hours_worked) FILTER (fate = 'orphaned'), 0)::DECIMAL(18, 4) AS orphaned_hours,
       round(coalesce(sum(cost) FILTER (fate = 'dropped'), 0), 2)::DECIMAL(18, 2) AS dropped_cost,
       count(DISTINCT project_id) FILTER (fate = 'dropped') AS dropped_projects
FROM (
    SELECT work_date, project_id, hours_worked, hours_worked::DECIMAL(30, 4) * salary_per_hour AS cost,
           CASE WHEN pesel IS NULL OR nip IS NULL THEN 'orphaned'
                WHEN end_date < date_trunc('month', work_date) THEN 'dropped'
                ELSE 'billed' END AS fate
    FROM stored_work LEFT JOIN stored_employees USING (employee_id)
    LEFT JOIN stored_projects USING (project_id) LEFT JOIN stored_clients USING (client_id)
) GROUP BY 1
