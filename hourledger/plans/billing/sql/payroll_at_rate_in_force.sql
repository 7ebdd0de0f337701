-- uses: typed_work, announced_rates
SELECT pesel, strftime(day, '%Y%m') AS year_month, sum(hours)::DECIMAL(18, 4) AS hours_worked,
       coalesce(sum(hours) FILTER (rate IS NULL), 0)::DECIMAL(18, 4) AS unpriced_hours,
       round(coalesce(sum(hours::DECIMAL(30, 4) * rate), 0), 2)::DECIMAL(18, 2) AS gross
FROM (
    SELECT pesel, day, hours, coalesce(
        (SELECT arg_max(rate, valid_from) FROM announced_rates r
         WHERE r.pesel = w.pesel AND valid_from <= day),
        (SELECT arg_min(salary_per_hour, e.employee_id) FROM stored_employees e
         WHERE e.pesel = w.pesel)) AS rate
    FROM typed_work w WHERE pesel IS NOT NULL AND day IS NOT NULL AND hours IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pesel, day ORDER BY batch_id DESC, row_id DESC) = 1
) GROUP BY 1, 2
