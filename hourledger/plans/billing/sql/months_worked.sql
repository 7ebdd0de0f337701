SELECT DISTINCT date_trunc('month', work_date)::DATE AS month,
       strftime(work_date, '%Y%m') AS year_month
FROM stored_work
