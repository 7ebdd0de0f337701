SELECT employee_id, work_date, count(*) AS entries, sum(hours_worked)::DECIMAL(18, 4) AS hours_worked
FROM stored_work w GROUP BY employee_id, work_date HAVING sum(w.hours_worked) > 24
