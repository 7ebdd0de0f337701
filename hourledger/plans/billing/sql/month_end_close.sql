-- uses: stream_ingest_timesheets
SELECT strftime(month, '%Y%m') AS year_month, client_id, sum(added)::BIGINT AS entries_added,
       sum(round(hours * salary_per_hour, 2))::DECIMAL(18, 2) AS amount,
       round(amount::DECIMAL(30, 2) * vat_rate_percent * 0.01, 2)::DECIMAL(18, 2) AS vat,
       (amount + vat)::DECIMAL(18, 2) AS total
FROM (
    SELECT date_trunc('month', work_date) AS month, project_id, employee_id,
           sum(hours_worked) AS hours, count(batch_id) AS added
    FROM (FROM stored_work UNION ALL BY NAME FROM stream_ingest_timesheets) GROUP BY ALL
)
JOIN stored_employees USING (employee_id) JOIN stored_projects USING (project_id)
JOIN stored_clients USING (client_id)
WHERE end_date >= month
  AND month IN (SELECT date_trunc('month', work_date) FROM stream_ingest_timesheets)
GROUP BY month, client_id, vat_rate_percent
