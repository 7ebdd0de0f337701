-- uses: typed_work
SELECT * FROM (
    SELECT row_id,
           unnest([CASE WHEN day > received_at THEN 'future_day' END,
                   CASE WHEN other_month THEN 'outside_month' END,
                   CASE WHEN project_id IS NULL THEN 'unknown_project' END,
                   CASE WHEN hours > 24 THEN 'excess_hours' END]) AS rule_name,
           batch_id,
           unnest([day_text, day_text, coalesce(project_name, '<null>'), hours_text]) AS detail
    FROM typed_work WHERE received_at IS NOT NULL
) WHERE rule_name IS NOT NULL
