-- uses: feed_cells, number_texts
SELECT feed, row_id, (CASE WHEN abs(value) < bound THEN value END)::DECIMAL(12, 4) AS number_value,
       CASE WHEN text IS NULL THEN 'null' WHEN number_value IS NULL THEN 'invalid' ELSE 'ok' END
           AS status
FROM feed_cells
JOIN (VALUES ('vat_rate_percent', 1000), ('salary_per_hour', 100000000), ('hours_worked', 100000))
    AS bounds (column_name, bound) USING (column_name)
LEFT JOIN number_texts USING (text)
