-- uses: typed_work
SELECT batch_id, strftime(day, '%Y%m') AS year_month, count(*) AS row_count,
       min(day) AS first_day, max(day) AS last_day
FROM typed_work WHERE day IS NOT NULL GROUP BY 1, 2
QUALIFY count(*) OVER (PARTITION BY batch_id) > 1
