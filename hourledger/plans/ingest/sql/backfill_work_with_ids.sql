-- uses: typed_work
SELECT (SELECT coalesce(max(work_id), 0) FROM stored_work)
           + row_number() OVER (ORDER BY employee_id, day, project_id, row_id) AS work_id,
       row_id, employee_id, day AS work_date, project_id, hours AS hours_worked
FROM (
    FROM typed_work WHERE usable AND NOT is_stored
    QUALIFY batch_id = min(batch_id) OVER (PARTITION BY employee_id, day, project_id)
)
