-- Every date text in the feeds with its value, which is null if the text is unreadable.
SELECT text, CASE WHEN NOT starts_with(iso, '0000') THEN TRY_CAST(iso AS DATE) END AS value
FROM (
    SELECT text, CASE WHEN regexp_full_match(text, '[0-9]{8}')
                          THEN text[1:4] || '-' || text[5:6] || '-' || text[7:8]
                      WHEN regexp_matches(dashed, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN dashed[1:10]
                      WHEN regexp_full_match(dashed, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                          THEN array_to_string(list_reverse(string_split(dashed, '-')), '-')
                 END AS iso
    FROM (
        SELECT text, translate(text, './', '--') AS dashed
        FROM (SELECT start_date AS text FROM project_feed
              UNION SELECT end_date FROM project_feed
              UNION SELECT employment_date FROM employee_feed
              UNION SELECT work_date FROM work_feed)
    )
)
