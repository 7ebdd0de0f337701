-- uses: pay_lines, monthly_invoices
SELECT year_month, client_id,
       row_number() OVER (PARTITION BY year_month ORDER BY client_id) AS invoice_no,
       c.client_name, address, city, invoice_items, amount, vat, total
FROM monthly_invoices JOIN stored_clients c USING (client_id)
JOIN (
    SELECT year_month, client_id,
           list(struct_pack(project_id, project_name, hours_worked, amount) ORDER BY project_id)
               AS invoice_items
    FROM (
        SELECT year_month, client_id, project_id, project_name,
               sum(hours_worked)::DECIMAL(18, 4) AS hours_worked,
               sum(gross)::DECIMAL(18, 2) AS amount
        FROM pay_lines GROUP BY ALL
    ) GROUP BY ALL
) USING (year_month, client_id)
