-- uses: feed_cells
SELECT feed, batch_id, min(batch_id) OVER (PARTITION BY feed, records) AS first_batch_id,
       len(records) AS row_count
FROM (
    SELECT feed, batch_id, list(record ORDER BY record) AS records
    FROM (
        SELECT feed, batch_id, list(coalesce(text, '') ORDER BY column_name) AS record
        FROM feed_cells GROUP BY feed, batch_id, row_id
    ) GROUP BY ALL
)
QUALIFY batch_id > first_batch_id
