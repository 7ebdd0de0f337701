-- uses: number_texts, date_texts
SELECT row_id, batch_id, nullif(pesel, '') AS pesel, first_name, last_name, job_position,
       phone_number, email, nullif(first_name, '') || ' ' || nullif(last_name, '') AS full_name,
       TRY_CAST(n.value AS DECIMAL(12, 4)) AS rate, d.value AS hired,
       coalesce((salary_per_hour <> '' AND rate IS NULL)
                OR (employment_date <> '' AND hired IS NULL), false) AS unreadable,
       coalesce('' IN (first_name, last_name, job_position, phone_number, department, email,
                       f.pesel, salary_per_hour, employment_date), true) AS incomplete,
       (SELECT min(department_id) FROM departments
        WHERE department_name = nullif(department, '')) AS department_id
FROM employee_feed f
LEFT JOIN number_texts n ON n.text = salary_per_hour
LEFT JOIN date_texts d ON d.text = employment_date
