-- uses: typed_clients
SELECT s.client_id AS stored_id, nip, client_name, coalesce(n.street, s.street) AS street,
       coalesce(n.address, s.address) AS address, coalesce(n.city, s.city) AS city,
       coalesce(n.postal_code, s.postal_code) AS postal_code,
       coalesce(n.vat, s.vat_rate_percent) AS vat_rate_percent,
       coalesce(n.phone, s.phone) AS phone, coalesce(n.email, s.email) AS email,
       CASE WHEN s.client_id IS NULL THEN 'inserted'
            WHEN n.row_id IS NULL THEN 'unchanged'
            WHEN (n.street, n.address, n.city, n.postal_code, n.vat, n.phone, n.email)
               = (s.street, s.address, s.city, s.postal_code, s.vat_rate_percent, s.phone, s.email)
                THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM stored_clients s FULL JOIN (
    FROM typed_clients WHERE NOT incomplete AND vat BETWEEN 0 AND 100 AND valid_email
    QUALIFY row_number() OVER (PARTITION BY nip, client_name ORDER BY batch_id DESC, row_id DESC) = 1
) n USING (nip, client_name)
