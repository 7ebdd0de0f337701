-- uses: monthly_payroll
SELECT * EXCLUDE (project_id, employee_id) FROM monthly_payroll
