-- uses: feed_cells
SELECT feed, batch_id, column_name, count(*) AS row_count,
       count(*) - count(nullif(text, '')) AS missing_count,
       count(DISTINCT nullif(text, '')) AS distinct_count,
       min(length(nullif(text, '')))::INTEGER AS min_length,
       max(length(nullif(text, '')))::INTEGER AS max_length
FROM feed_cells GROUP BY ALL
