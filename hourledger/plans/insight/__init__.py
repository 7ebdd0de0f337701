"""Cost, attendance and staffing analytics over stored timesheet entries."""
