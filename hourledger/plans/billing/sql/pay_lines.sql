SELECT month, strftime(month, '%Y%m') AS year_month, project_id, employee_id, client_id,
       project_name, first_name, last_name, job_position, email, hours_worked,
       round(hours_worked::DECIMAL(30, 4) * salary_per_hour, 2)::DECIMAL(18, 2) AS gross,
       round(hours_worked::DECIMAL(30, 4) * salary_per_hour * 0.77, 2)::DECIMAL(18, 2) AS net
FROM (
    SELECT date_trunc('month', work_date)::DATE AS month, project_id, employee_id,
           sum(hours_worked)::DECIMAL(18, 4) AS hours_worked
    FROM stored_work GROUP BY ALL
)
JOIN stored_projects USING (project_id) JOIN stored_employees USING (employee_id)
WHERE end_date >= month
