-- uses: number_texts
SELECT row_id, batch_id, nullif(client_name, '') AS client_name, street, address, city, postal_code,
       phone, nullif(email, '') AS email, nullif(nip, '') AS nip,
       TRY_CAST(n.value AS DECIMAL(7, 4)) AS vat,
       coalesce(vat_rate_percent <> '' AND vat IS NULL, false) AS unreadable,
       regexp_full_match(nullif(f.email, ''), '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}')
           AS valid_email,
       coalesce('' IN (f.client_name, street, address, city, postal_code, vat_rate_percent, phone,
                       f.email, f.nip), true) AS incomplete
FROM client_feed f LEFT JOIN number_texts n ON n.text = vat_rate_percent
