SELECT year_month, department_name, count(DISTINCT employee_id) AS headcount,
       sum(hours)::DECIMAL(18, 4) AS hours_worked,
       round(sum(hours * salary_per_hour), 2)::DECIMAL(18, 2) AS labour_cost
FROM (
    SELECT strftime(work_date, '%Y%m') AS year_month, employee_id,
           hours_worked::DECIMAL(30, 4) AS hours
    FROM stored_work
)
JOIN stored_employees USING (employee_id) JOIN departments USING (department_id)
GROUP BY CUBE (year_month, department_name) HAVING count(*) > 0
