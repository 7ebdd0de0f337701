-- uses: typed_employees
SELECT row_id, rule_name, batch_id,
       coalesce(CASE rule_name WHEN 'unknown_department' THEN full_name ELSE pesel END, '<null>')
           AS detail
FROM (
    SELECT *, unnest([CASE WHEN unreadable THEN 'unreadable' END,
                      CASE WHEN holders > 1 THEN 'duplicate' END,
                      CASE WHEN department_id IS NULL THEN 'unknown_department' END]) AS rule_name
    FROM (SELECT *, count(pesel) OVER (PARTITION BY batch_id, pesel) AS holders FROM typed_employees)
) WHERE rule_name IS NOT NULL
