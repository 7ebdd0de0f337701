-- Each feed's rules in order, with the words that the error log has for them.
SELECT * FROM (VALUES
    ('clients', 1, 'empty', 'No clients were found'),
    ('clients', 2, 'unreadable', 'There are unreadable values'),
    ('clients', 3, 'duplicate', 'There are clients with the same nip'),
    ('clients', 4, 'vat_range', 'There are clients with vat rate over 100% or below 0%'),
    ('clients', 5, 'invalid_email', 'There are clients with invalid emails'),
    ('clients', 6, 'missing_value', 'There are missing values'),
    ('projects', 1, 'empty', 'No projects were found'),
    ('projects', 2, 'unreadable', 'There are unreadable values'),
    ('projects', 3, 'date_range',
     'There are projects with start date later than end date or start date earlier than now'),
    ('projects', 4, 'unknown_client', 'There are projects with clients that do not exist'),
    ('projects', 5, 'duplicate', 'There are duplicated projects'),
    ('projects', 6, 'missing_value', 'There are missing values'),
    ('employees', 1, 'empty', 'No employees were found'),
    ('employees', 2, 'unreadable', 'There are unreadable values'),
    ('employees', 3, 'duplicate', 'There are employees with duplicated pesels'),
    ('employees', 4, 'unknown_department', 'There are employees with departments that do not exist'),
    ('employees', 5, 'missing_value', 'There are missing values'),
    ('month_work', 1, 'empty', 'No month work data were found'),
    ('month_work', 2, 'unreadable', 'There are unreadable values'),
    ('month_work', 3, 'missing_employee', 'There are employees that do not exist'),
    ('month_work', 4, 'duplicate_day', 'There are duplicated days'),
    ('month_work', 5, 'future_day', 'There are days from the future'),
    ('month_work', 6, 'outside_month', 'There are days that are not from the same month'),
    ('month_work', 7, 'unknown_project', 'There are projects that do not exist'),
    ('month_work', 8, 'excess_hours', 'There are hours worked that are more than 24'),
    ('month_work', 9, 'missing_value', 'There are missing values')
) AS rules (feed, rule_order, rule_name, words)
