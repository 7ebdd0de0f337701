-- uses: date_texts
SELECT row_id, batch_id, nullif(project_name, '') AS project_name,
       nullif(f.client_name, '') AS client_name, s.value AS starts, e.value AS ends,
       coalesce((start_date <> '' AND starts IS NULL) OR (end_date <> '' AND ends IS NULL), false)
           AS unreadable,
       starts > ends OR starts < received_at AS out_of_range,
       coalesce('' IN (f.project_name, f.client_name, start_date, end_date), true) AS incomplete,
       (SELECT min(client_id) FROM stored_clients c
        WHERE c.client_name = nullif(f.client_name, '')) AS client_id
FROM project_feed f
LEFT JOIN batches USING (batch_id)
LEFT JOIN date_texts s ON s.text = start_date
LEFT JOIN date_texts e ON e.text = end_date
