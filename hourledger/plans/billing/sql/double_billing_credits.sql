SELECT strftime(month, '%Y%m') AS year_month, client_id,
       sum(round(old_hours * salary_per_hour, 2))::DECIMAL(18, 2) AS old_amount,
       sum(round(new_hours * salary_per_hour, 2))::DECIMAL(18, 2) AS new_amount,
       (round(new_amount::DECIMAL(30, 2) * vat_rate_percent * 0.01, 2)
        - round(old_amount::DECIMAL(30, 2) * vat_rate_percent * 0.01, 2))::DECIMAL(18, 2)
           AS vat_change
FROM (
    SELECT date_trunc('month', work_date)::DATE AS month, project_id, employee_id,
           sum(hours_worked) AS old_hours, sum(hours_worked) FILTER (is_first) AS new_hours
    FROM (
        SELECT *, work_id = min(work_id) OVER (PARTITION BY employee_id, work_date, project_id)
                      AS is_first
        FROM stored_work
    ) GROUP BY ALL
)
JOIN stored_employees USING (employee_id) JOIN stored_projects USING (project_id)
JOIN stored_clients USING (client_id)
WHERE end_date >= month
GROUP BY month, client_id, vat_rate_percent HAVING old_amount <> new_amount
