-- uses: typed_employees
SELECT * FROM (
    SELECT employee_id,
           unnest(['job_position', 'phone_number', 'email', 'department', 'salary_per_hour',
                   'employment_date']) AS column_name,
           unnest([s.job_position, s.phone_number, s.email, department_name,
                   s.salary_per_hour::VARCHAR, s.employment_date::VARCHAR]) AS stored_value,
           unnest([f.job_position, f.phone_number, f.email, f.department, t.rate::VARCHAR,
                   t.hired::VARCHAR]) AS feed_value,
           f.batch_id
    FROM stored_employees s
    LEFT JOIN departments USING (department_id)
    JOIN (FROM employee_feed
          QUALIFY row_number() OVER (PARTITION BY pesel, first_name, last_name
                                     ORDER BY batch_id DESC, row_id DESC) = 1
    ) f USING (pesel, first_name, last_name)
    JOIN typed_employees t USING (row_id)
) WHERE feed_value NOT IN ('', stored_value)
