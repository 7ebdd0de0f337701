-- uses: typed_projects
SELECT * FROM (
    SELECT row_id,
           unnest([CASE WHEN unreadable THEN 'unreadable' END,
                   CASE WHEN out_of_range THEN 'date_range' END,
                   CASE WHEN client_id IS NULL AND NOT delivered THEN 'unknown_client' END,
                   CASE WHEN holders > 1 THEN 'duplicate' END]) AS rule_name,
           batch_id, coalesce(project_name, '<null>') AS detail
    FROM (
        SELECT *, count(project_name) OVER (PARTITION BY batch_id, project_name) AS holders,
               EXISTS (FROM client_feed c
                       WHERE c.batch_id = p.batch_id AND c.client_name = p.client_name) AS delivered
        FROM typed_projects p
    )
) WHERE rule_name IS NOT NULL
