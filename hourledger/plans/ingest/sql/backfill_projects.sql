-- uses: typed_projects
SELECT DISTINCT batch_id, project_name, client_id, starts AS start_date, ends AS end_date,
       'No description' AS description
FROM typed_projects ANTI JOIN stored_projects USING (project_name, client_id)
WHERE NOT incomplete AND NOT unreadable AND client_id IS NOT NULL
QUALIFY batch_id = min(batch_id) OVER (PARTITION BY project_name, client_id)
