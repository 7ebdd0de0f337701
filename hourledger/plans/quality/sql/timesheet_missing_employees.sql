SELECT batch_id, employee_id, first_name || ' ' || last_name AS detail
FROM batches b, stored_employees e
WHERE NOT EXISTS (FROM work_feed w WHERE w.batch_id = b.batch_id AND nullif(w.pesel, '') = e.pesel)
