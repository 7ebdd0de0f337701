-- uses: typed_work
SELECT row_id, batch_id,
       CASE WHEN reason IS NOT NULL THEN reason
            WHEN is_stored OR row_number() OVER (PARTITION BY reason, employee_id, day, project_id
                                                 ORDER BY batch_id, row_id) > 1 THEN 'known'
            ELSE 'added' END AS outcome
FROM (
    SELECT *, CASE WHEN incomplete THEN 'missing_value'
                   WHEN unreadable THEN 'unreadable'
                   WHEN day > received_at THEN 'future_day'
                   WHEN other_month THEN 'outside_month'
                   WHEN employee_id IS NULL THEN 'unknown_employee'
                   WHEN project_id IS NULL THEN 'unknown_project'
                   WHEN hours > 24 THEN 'excess_hours' END AS reason
    FROM typed_work WHERE received_at IS NOT NULL
)
