-- uses: typed_work
SELECT employee_id, work_date, project_id,
       CASE WHEN old_hours IS NULL THEN 'inserted' ELSE 'updated' END AS outcome,
       old_hours, new_hours
FROM (
    SELECT employee_id, day AS work_date, project_id, hours AS new_hours
    FROM typed_work WHERE usable AND hours <= 24
    QUALIFY row_number() OVER (PARTITION BY employee_id, day, project_id
                               ORDER BY batch_id DESC, row_id DESC) = 1
) LEFT JOIN (
    SELECT employee_id, work_date, project_id, sum(hours_worked)::DECIMAL(18, 4) AS old_hours
    FROM stored_work GROUP BY ALL
) USING (employee_id, work_date, project_id)
WHERE old_hours IS DISTINCT FROM new_hours
