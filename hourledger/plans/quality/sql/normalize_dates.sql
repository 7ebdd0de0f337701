-- uses: feed_cells, date_texts
SELECT feed, row_id, column_name, value AS date_value,
       CASE WHEN text IS NULL THEN 'null' WHEN value IS NULL THEN 'invalid' ELSE 'ok' END AS status
FROM feed_cells LEFT JOIN date_texts USING (text)
WHERE ends_with(column_name, '_date')
