-- The rows that each feed's load appends when it runs on its own.
-- uses: gate_verdicts
SELECT feed, row_id, batch_id, client_name AS detail, client_name AS counted
FROM typed_clients JOIN gate_verdicts USING (batch_id)
ANTI JOIN stored_clients USING (nip, client_name)
WHERE feed = 'clients' AND status = 0
QUALIFY batch_id = min(batch_id) OVER (PARTITION BY nip, client_name)
UNION ALL
SELECT feed, row_id, batch_id, project_name, project_name
FROM typed_projects JOIN gate_verdicts USING (batch_id)
ANTI JOIN stored_projects USING (project_name, client_id)
WHERE feed = 'projects' AND status = 0
QUALIFY batch_id = min(batch_id) OVER (PARTITION BY project_name, client_id)
UNION ALL
SELECT feed, row_id, batch_id, pesel, pesel
FROM typed_employees JOIN gate_verdicts USING (batch_id)
ANTI JOIN stored_employees USING (pesel, first_name, last_name)
WHERE feed = 'employees' AND status = 0
QUALIFY batch_id = min(batch_id) OVER (PARTITION BY pesel, first_name, last_name)
UNION ALL
SELECT feed, row_id, batch_id, day_text || ' ' || pesel, day::VARCHAR
FROM typed_work JOIN gate_verdicts USING (batch_id)
WHERE feed = 'month_work' AND status = 0 AND usable AND NOT is_stored
QUALIFY batch_id = min(batch_id) OVER (PARTITION BY employee_id, day, project_id)
