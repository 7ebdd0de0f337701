-- uses: number_texts, date_texts
SELECT row_id, batch_id, received_at, nullif(f.pesel, '') AS pesel,
       nullif(f.project_name, '') AS project_name, nullif(work_date, '') AS day_text,
       nullif(hours_worked, '') AS hours_text, d.value AS day,
       TRY_CAST(n.value AS DECIMAL(9, 4)) AS hours, e.employee_id, p.project_id,
       strftime(d.value, '%Y%m') <> coalesce(nullif(work_month, ''), strftime(received_at, '%Y%m'))
           AS other_month,
       coalesce((work_date <> '' AND day IS NULL) OR (hours_worked <> '' AND hours IS NULL), false)
           AS unreadable,
       coalesce('' IN (f.pesel, work_date, f.project_name, hours_worked), true) AS incomplete,
       day IS NOT NULL AND hours IS NOT NULL AND e.employee_id IS NOT NULL
           AND p.project_id IS NOT NULL AS usable,
       EXISTS (FROM stored_work w WHERE w.employee_id = e.employee_id AND w.work_date = d.value
                                    AND w.project_id = p.project_id) AS is_stored
FROM work_feed f
LEFT JOIN batches USING (batch_id)
LEFT JOIN number_texts n ON n.text = hours_worked
LEFT JOIN date_texts d ON d.text = work_date
LEFT JOIN (SELECT pesel, min(employee_id) AS employee_id FROM stored_employees GROUP BY ALL) e
       ON e.pesel = nullif(f.pesel, '')
LEFT JOIN (SELECT project_name, min(project_id) AS project_id FROM stored_projects GROUP BY ALL) p
       ON p.project_name = nullif(f.project_name, '')
