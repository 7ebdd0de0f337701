SELECT project_id, date_trunc('week', work_date)::DATE AS week_start,
       sum(hours_worked)::DECIMAL(18, 4) AS hours_worked, count(DISTINCT employee_id) AS headcount
FROM stored_work GROUP BY 1, 2
