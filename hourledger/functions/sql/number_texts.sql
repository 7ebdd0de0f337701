-- Every number text in the feeds with its value, which is null if the text is unreadable.
SELECT text, CASE WHEN regexp_full_match(plain, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                  THEN TRY_CAST(plain AS DECIMAL(30, 4)) END AS value
FROM (
    SELECT text, CASE WHEN commas > 0 AND dots > 0 AND regexp_matches(bare, ',[^.]*$')
                          THEN replace(replace(bare, '.', ''), ',', '.')
                      WHEN commas > 0 AND dots > 0 THEN replace(bare, ',', '')
                      WHEN commas + dots > 1 THEN regexp_replace(bare, '[,.]', '', 'g')
                      ELSE replace(bare, ',', '.') END AS plain
    FROM (
        SELECT text, replace(text, ' ', '') AS bare,
               length(text) - length(replace(text, ',', '')) AS commas,
               length(text) - length(replace(text, '.', '')) AS dots
        FROM (SELECT vat_rate_percent AS text FROM client_feed
              UNION SELECT salary_per_hour FROM employee_feed
              UNION SELECT hours_worked FROM work_feed)
    )
)
