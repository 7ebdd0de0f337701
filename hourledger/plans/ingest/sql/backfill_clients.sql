-- uses: typed_clients
SELECT DISTINCT batch_id, client_name, street, address, city, postal_code, vat AS vat_rate_percent,
       phone, email, nip
FROM typed_clients ANTI JOIN stored_clients USING (nip, client_name)
WHERE NOT incomplete AND NOT unreadable
QUALIFY batch_id = min(batch_id) OVER (PARTITION BY nip, client_name)
