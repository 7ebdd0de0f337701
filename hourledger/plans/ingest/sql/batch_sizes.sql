SELECT 'clients' AS feed, batch_id, count(row_id) AS rows_staged
FROM batches LEFT JOIN client_feed USING (batch_id) GROUP BY batch_id
UNION ALL SELECT 'projects', batch_id, count(row_id)
FROM batches LEFT JOIN project_feed USING (batch_id) GROUP BY batch_id
UNION ALL SELECT 'employees', batch_id, count(row_id)
FROM batches LEFT JOIN employee_feed USING (batch_id) GROUP BY batch_id
UNION ALL SELECT 'month_work', batch_id, count(row_id)
FROM batches LEFT JOIN work_feed USING (batch_id) GROUP BY batch_id
