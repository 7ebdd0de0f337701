-- uses: typed_work
SELECT batch_id, pesel, day AS work_date, count(*) AS row_count,
       coalesce(sum(hours), 0)::DECIMAL(18, 4) AS hours_worked,
       count(*) > 1 AS is_duplicate, coalesce(sum(hours), 0) > 24 AS is_excess
FROM typed_work WHERE pesel IS NOT NULL AND day IS NOT NULL
GROUP BY batch_id, pesel, day HAVING is_duplicate OR is_excess
