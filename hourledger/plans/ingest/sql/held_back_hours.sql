-- uses: gate_verdicts
SELECT batch_id, failed_rule, count(DISTINCT employee_id) AS employees, count(*) AS entries,
       sum(hours)::DECIMAL(18, 4) AS hours_worked,
       round(sum(hours::DECIMAL(30, 4) * salary_per_hour), 2)::DECIMAL(18, 2) AS labour_cost
FROM (
    SELECT batch_id, failed_rule, employee_id, hours
    FROM typed_work JOIN gate_verdicts USING (batch_id)
    WHERE feed = 'month_work' AND usable AND hours <= 24 AND NOT is_stored
    WINDOW entry AS (PARTITION BY employee_id, day, project_id)
    QUALIFY min(status) OVER entry = 1 AND row_number() OVER (entry ORDER BY batch_id, row_id) = 1
)
JOIN stored_employees USING (employee_id)
GROUP BY ALL
