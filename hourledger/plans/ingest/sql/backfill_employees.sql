-- uses: typed_employees
SELECT DISTINCT batch_id, pesel, first_name, last_name, department_id, job_position, phone_number,
       email, rate AS salary_per_hour, hired AS employment_date
FROM typed_employees ANTI JOIN stored_employees USING (pesel, first_name, last_name)
WHERE NOT incomplete AND NOT unreadable AND department_id IS NOT NULL
QUALIFY batch_id = min(batch_id) OVER (PARTITION BY pesel, first_name, last_name)
