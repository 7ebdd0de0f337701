SELECT strftime(work_date, '%Y%m') AS year_month, client_id, count(*) AS entries,
       sum(hours_worked)::DECIMAL(18, 4) AS hours_worked,
       round(sum(hours_worked::DECIMAL(30, 4) * salary_per_hour), 2)::DECIMAL(18, 2) AS accrued_cost
FROM stored_work JOIN stored_employees USING (employee_id) JOIN stored_projects USING (project_id)
WHERE end_date >= date_trunc('month', work_date) GROUP BY 1, 2
