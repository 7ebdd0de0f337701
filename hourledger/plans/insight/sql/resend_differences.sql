-- uses: typed_work
SELECT pesel, day AS work_date, batch_id, lag(batch_id) OVER sent AS previous_batch_id,
       lag(project_name) OVER sent AS old_project, project_name AS new_project,
       lag(hours) OVER sent AS old_hours, hours AS new_hours
FROM (
    FROM typed_work WHERE NOT incomplete AND NOT unreadable
    QUALIFY row_id = max(row_id) OVER (PARTITION BY batch_id, pesel, day)
)
WINDOW sent AS (PARTITION BY pesel, day ORDER BY batch_id)
QUALIFY old_project <> new_project OR old_hours <> new_hours
