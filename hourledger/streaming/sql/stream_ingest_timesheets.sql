-- uses: typed_work, added_rows
SELECT employee_id, day AS work_date, project_id, hours AS hours_worked, batch_id
FROM typed_work JOIN added_rows USING (row_id, batch_id) WHERE feed = 'month_work'
