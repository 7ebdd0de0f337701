-- uses: months_worked
SELECT year_month, project_id, start_date <= last_day(month) AS has_started,
       NOT EXISTS (FROM stored_work w WHERE w.project_id = p.project_id
                                        AND date_trunc('month', work_date) = month) AS is_idle
FROM stored_projects p JOIN months_worked ON end_date >= month
