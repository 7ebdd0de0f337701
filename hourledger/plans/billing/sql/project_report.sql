-- uses: pay_lines
SELECT project_id, project_name, coalesce(work_entries, []) AS work_entries,
       coalesce(project_cost, 0)::DECIMAL(18, 2) AS project_cost
FROM stored_projects LEFT JOIN (
    SELECT project_id, sum(gross) AS project_cost,
           list(struct_pack(employee_id, first_name, last_name, job_position, email, hours_worked,
                            gross, net) ORDER BY employee_id) AS work_entries
    FROM pay_lines WHERE year_month = '202404' GROUP BY project_id
) USING (project_id)
WHERE end_date >= DATE '2024-04-01'
