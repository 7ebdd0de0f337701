-- uses: stream_ingest_timesheets, typed_work, gate_verdicts
SELECT a.employee_id, work_date, a.project_id, a.batch_id, hours_worked AS old_hours, new_batch_id,
       new_hours
FROM stream_ingest_timesheets a JOIN batches USING (batch_id)
LEFT JOIN (
    SELECT employee_id, day, project_id, min(batch_id) AS new_batch_id,
           arg_min(hours, batch_id) AS new_hours
    FROM typed_work JOIN gate_verdicts USING (batch_id) JOIN batches USING (batch_id)
    WHERE feed = 'month_work' AND status = 0 AND username <> 'loader' GROUP BY ALL
) n ON n.employee_id = a.employee_id AND day = work_date AND n.project_id = a.project_id
WHERE username = 'loader'
