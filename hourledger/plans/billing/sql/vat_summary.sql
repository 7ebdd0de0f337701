-- uses: months_worked, monthly_invoices
SELECT date_trunc('quarter', month)::DATE AS quarter_start, vat_rate_percent, count(*) AS invoices,
       sum(amount)::DECIMAL(18, 2) AS amount, sum(vat)::DECIMAL(18, 2) AS vat
FROM monthly_invoices JOIN stored_clients USING (client_id) JOIN months_worked USING (year_month)
GROUP BY ALL
