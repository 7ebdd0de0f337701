WITH days AS (SELECT employee_id, work_date, sum(hours_worked) AS hours FROM stored_work GROUP BY ALL)
SELECT employee_id, strftime(work_date, '%Y%m') AS year_month,
       list(hours::DECIMAL(18, 4) ORDER BY work_date) AS daily_hours,
       sum(hours)::DECIMAL(18, 4) AS hours_worked
FROM (
    SELECT employee_id,
           unnest(generate_series(month, last_day(month), INTERVAL 1 DAY))::DATE AS work_date
    FROM (SELECT DISTINCT employee_id, date_trunc('month', work_date) AS month FROM days)
) LEFT JOIN days USING (employee_id, work_date)
GROUP BY 1, 2
