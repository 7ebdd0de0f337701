-- uses: feed_cells
SELECT feed, row_id, column_name, batch_id FROM feed_cells
WHERE coalesce(text, '') = '' AND column_name NOT IN ('country', 'description')
