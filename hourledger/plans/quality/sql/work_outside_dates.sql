SELECT work_id, employee_id, project_id, work_date, hours_worked,
       coalesce(work_date < start_date, false) AS before_start,
       coalesce(work_date > end_date, false) AS after_end,
       coalesce(work_date < employment_date, false) AS before_hire
FROM stored_work
LEFT JOIN stored_projects USING (project_id) LEFT JOIN stored_employees USING (employee_id)
WHERE before_start OR after_end OR before_hire
