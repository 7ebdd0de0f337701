-- One row per feed row and text column.
SELECT 'clients' AS feed, * FROM client_feed
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_id, batch_id))))
UNION ALL SELECT 'projects', * FROM project_feed
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_id, batch_id))))
UNION ALL SELECT 'employees', * FROM employee_feed
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_id, batch_id))))
UNION ALL SELECT 'month_work', * FROM work_feed
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_id, batch_id))))
