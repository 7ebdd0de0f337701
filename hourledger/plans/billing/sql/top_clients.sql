-- uses: monthly_invoices
SELECT year_month,
       (row_number() OVER (PARTITION BY year_month ORDER BY amount DESC, client_id))::INTEGER AS place,
       client_id, client_name, amount,
       amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY year_month), 0)::DOUBLE AS amount_share
FROM monthly_invoices QUALIFY place <= 10
