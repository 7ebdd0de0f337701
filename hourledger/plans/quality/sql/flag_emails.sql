-- uses: feed_cells
SELECT feed, row_id, text AS email,
       regexp_full_match(text, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}') AS is_valid
FROM feed_cells WHERE column_name = 'email'
