-- uses: typed_work
SELECT strftime(day, '%Y%m') AS year_month, count(*) AS person_days,
       count(*) FILTER (delay > 7) AS late_days, avg(delay) AS mean_delay,
       max(delay)::INTEGER AS max_delay
FROM (
    SELECT pesel, day, min(received_at)::DATE - day AS delay
    FROM typed_work WHERE pesel IS NOT NULL GROUP BY pesel, day
) ANTI JOIN (
    SELECT pesel, work_date AS day FROM stored_work JOIN stored_employees USING (employee_id)
) USING (pesel, day)
WHERE delay >= 0 GROUP BY 1
