-- uses: typed_clients
SELECT * FROM (
    SELECT row_id,
           unnest([CASE WHEN unreadable THEN 'unreadable' END,
                   CASE WHEN holders > 1 THEN 'duplicate' END,
                   CASE WHEN vat NOT BETWEEN 0 AND 100 THEN 'vat_range' END,
                   CASE WHEN NOT valid_email THEN 'invalid_email' END]) AS rule_name,
           batch_id, coalesce(client_name, '<null>') AS detail
    FROM (SELECT *, count(nip) OVER (PARTITION BY batch_id, nip) AS holders FROM typed_clients)
) WHERE rule_name IS NOT NULL
