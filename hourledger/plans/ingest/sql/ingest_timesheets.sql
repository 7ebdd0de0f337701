-- uses: load_outcomes, stream_ingest_timesheets
SELECT * EXCLUDE (feed),
       (SELECT coalesce(sum(hours_worked), 0) FROM stream_ingest_timesheets a
        WHERE a.batch_id = o.batch_id)::DECIMAL(18, 4) AS hours_added,
       (SELECT count(*) FROM typed_work w
        WHERE w.batch_id = o.batch_id AND status = 0 AND employee_id IS NULL) AS rows_unmatched
FROM load_outcomes o WHERE feed = 'month_work'
