SELECT *, (sum(gross) OVER (PARTITION BY employee_id, year_month[1:4] ORDER BY year_month))
              ::DECIMAL(18, 2) AS gross_year_to_date
FROM (
    SELECT employee_id, strftime(work_date, '%Y%m') AS year_month,
           (count(*) FILTER (hours > 0))::INTEGER AS days_worked,
           sum(hours)::DECIMAL(18, 4) AS hours_worked,
           round(sum(hours * salary_per_hour), 2)::DECIMAL(18, 2) AS gross,
           round(sum(hours * salary_per_hour) * 0.77, 2)::DECIMAL(18, 2) AS net
    FROM (SELECT employee_id, work_date, sum(hours_worked) AS hours FROM stored_work GROUP BY ALL)
    JOIN stored_employees USING (employee_id) GROUP BY 1, 2
)
