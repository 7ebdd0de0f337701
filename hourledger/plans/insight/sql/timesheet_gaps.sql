SELECT employee_id, last_reported, next_reported, count(*)::INTEGER AS missing_weekdays
FROM (
    SELECT *, unnest(generate_series(last_reported + 1, next_reported - 1, INTERVAL 1 DAY)) AS day
    FROM (
        SELECT employee_id, work_date AS last_reported,
               lead(work_date) OVER (PARTITION BY employee_id ORDER BY work_date) AS next_reported
        FROM (SELECT DISTINCT employee_id, work_date FROM stored_work)
    )
) WHERE isodow(day) <= 5 GROUP BY ALL HAVING count(*) >= 5
