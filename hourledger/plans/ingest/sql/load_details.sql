-- uses: added_rows
SELECT feed, row_id, batch_id, detail FROM added_rows
