SELECT employee_id, year_month, long_days, weekday_overtime::DECIMAL(18, 4) AS weekday_overtime,
       weekend_hours::DECIMAL(18, 4) AS weekend_hours,
       round((weekday_overtime + weekend_hours) * salary_per_hour, 2)::DECIMAL(18, 2)
           AS overtime_cost
FROM (
    SELECT employee_id, strftime(work_date, '%Y%m') AS year_month,
           count(*) FILTER (isodow(work_date) <= 5) AS long_days,
           coalesce(sum(hours - 8) FILTER (isodow(work_date) <= 5), 0) AS weekday_overtime,
           coalesce(sum(hours) FILTER (isodow(work_date) > 5), 0) AS weekend_hours
    FROM (SELECT employee_id, work_date, sum(hours_worked) AS hours FROM stored_work GROUP BY ALL)
    WHERE hours > if(isodow(work_date) <= 5, 8, 0)
    GROUP BY ALL
) JOIN stored_employees USING (employee_id)
