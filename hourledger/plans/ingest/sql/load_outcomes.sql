-- uses: gate_verdicts, added_rows
SELECT feed, batch_id, status, failed_rule, rows_staged, count(row_id) AS rows_added
FROM gate_verdicts LEFT JOIN added_rows USING (feed, batch_id) GROUP BY ALL
