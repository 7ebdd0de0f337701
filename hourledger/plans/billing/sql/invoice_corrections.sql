-- uses: typed_work, months_worked
SELECT year_month, client_id,
       sum(round(old_hours * salary_per_hour, 2))::DECIMAL(18, 2) AS old_amount,
       sum(round(new_hours * salary_per_hour, 2))::DECIMAL(18, 2) AS new_amount,
       (round(new_amount::DECIMAL(30, 2) * vat_rate_percent * 0.01, 2)
        - round(old_amount::DECIMAL(30, 2) * vat_rate_percent * 0.01, 2))::DECIMAL(18, 2) AS vat_change
FROM (
    SELECT date_trunc('month', work_date)::DATE AS month, project_id, employee_id,
           coalesce(sum(hours_worked) FILTER (work_id IS NOT NULL), 0) AS old_hours,
           sum(hours_worked) AS new_hours
    FROM (
        FROM stored_work
        UNION ALL BY NAME
        SELECT employee_id, day AS work_date, project_id, hours AS hours_worked
        FROM typed_work WHERE usable AND hours <= 24 AND NOT is_stored
        QUALIFY row_number() OVER (PARTITION BY employee_id, day, project_id
                                   ORDER BY batch_id, row_id) = 1
    ) GROUP BY ALL
)
JOIN months_worked USING (month) JOIN stored_employees USING (employee_id)
JOIN stored_projects USING (project_id) JOIN stored_clients USING (client_id)
WHERE end_date >= month
GROUP BY year_month, client_id, vat_rate_percent HAVING old_amount <> new_amount
