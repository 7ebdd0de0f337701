"""Jobs that compute payroll, monthly reports and invoices from stored hours."""
