WITH worked AS (
    SELECT project_id, date_trunc('month', work_date) AS month, sum(hours_worked) AS hours,
           round(sum(hours_worked::DECIMAL(30, 4) * salary_per_hour), 2) AS cost
    FROM stored_work JOIN stored_employees USING (employee_id) GROUP BY ALL
)
SELECT project_id, strftime(month, '%Y%m') AS year_month,
       coalesce(hours, 0)::DECIMAL(18, 4) AS hours_worked,
       coalesce(cost, 0)::DECIMAL(18, 2) AS labour_cost,
       (sum(cost) OVER (PARTITION BY project_id ORDER BY month))::DECIMAL(18, 2) AS cost_to_date
FROM (
    SELECT project_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM worked GROUP BY project_id
) LEFT JOIN worked USING (project_id, month)
