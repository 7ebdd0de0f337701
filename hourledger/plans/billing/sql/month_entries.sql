SELECT work_id, work_date, project_id, employee_id, first_name, last_name, hours_worked,
       salary_per_hour
FROM stored_work JOIN stored_employees USING (employee_id)
WHERE strftime(work_date, '%Y%m') = '202404'
