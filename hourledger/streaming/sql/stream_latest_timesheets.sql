-- uses: typed_work
SELECT pesel, day AS work_date, project_name, hours AS hours_worked, batch_id,
       count(*) OVER (PARTITION BY pesel, day) AS times_sent
FROM typed_work WHERE NOT incomplete AND NOT unreadable
QUALIFY row_number() OVER (PARTITION BY pesel, day ORDER BY batch_id DESC, row_id DESC) = 1
