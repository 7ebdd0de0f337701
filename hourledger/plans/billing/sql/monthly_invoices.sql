-- uses: pay_lines
SELECT year_month, client_id, client_name, nip, hours_worked::DECIMAL(18, 4) AS hours_worked,
       net_amount::DECIMAL(18, 2) AS amount,
       round(net_amount * vat_rate_percent * 0.01, 2)::DECIMAL(18, 2) AS vat,
       (net_amount + vat)::DECIMAL(18, 2) AS total
FROM (
    SELECT year_month, client_id, sum(hours_worked) AS hours_worked, sum(gross) AS net_amount
    FROM pay_lines GROUP BY ALL
) JOIN stored_clients USING (client_id)
