-- uses: monthly_invoices
WITH billed AS (
    SELECT client_id, strptime(year_month, '%Y%m') AS month, amount,
           year_month = min(year_month) OVER (PARTITION BY client_id) AS is_first
    FROM monthly_invoices
), earlier AS (
    SELECT client_id, month + INTERVAL 1 MONTH AS month, amount AS before FROM billed
)
SELECT strftime(month, '%Y%m') AS year_month,
       coalesce(sum(before), 0)::DECIMAL(18, 2) AS opening,
       coalesce(sum(amount) FILTER (is_first), 0)::DECIMAL(18, 2) AS gained,
       coalesce(sum(amount) FILTER (before IS NULL AND NOT is_first), 0)::DECIMAL(18, 2)
           AS returned,
       coalesce(sum(amount - before) FILTER (amount > before), 0)::DECIMAL(18, 2) AS grown,
       coalesce(sum(amount - before) FILTER (amount < before), 0)::DECIMAL(18, 2) AS shrunk,
       coalesce(sum(-before) FILTER (amount IS NULL), 0)::DECIMAL(18, 2) AS lost,
       sum(amount)::DECIMAL(18, 2) AS closing
FROM billed FULL JOIN earlier USING (client_id, month)
GROUP BY month HAVING count(amount) > 0
