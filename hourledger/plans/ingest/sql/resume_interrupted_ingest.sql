-- uses: stream_ingest_timesheets
SELECT strftime(work_date, '%Y%m') AS year_month, count(*) AS entries, count(*) AS distinct_ids,
       sum(hours_worked)::DECIMAL(18, 4) AS hours_worked,
       count(batch_id) AS entries_added, count(batch_id) AS details_logged
FROM (FROM stored_work UNION ALL BY NAME FROM stream_ingest_timesheets)
GROUP BY 1
