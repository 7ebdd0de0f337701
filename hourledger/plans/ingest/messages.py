"""Log message templates. Users and tools search the logs for this text, so keep it stable."""

ERROR_PREFIX = "There is an error in {feed} data: "

# Rejection messages shared by all feeds, keyed by rule.
COMMON_REJECTION_MESSAGES = {
    "bad_header": "There are missing, unknown or repeated column names in the temporary table!",
    "ragged": "There are records with the wrong number of fields in the temporary table!",
    "unreadable": "There are unreadable values in the temporary table!",
    "missing_value": "There are missing values in the temporary table!",
}

# Rejection messages, keyed by feed and rule.
REJECTION_MESSAGES = {
    "clients": {
        "empty": "No clients were found in the temporary table!",
        "duplicate": "There are clients with the same nip in the temporary table!",
        "duplicate_name": "There are clients with the same name in the temporary table!",
        "vat_range": (
            "There are clients with vat rate over 100% or below 0% in the temporary table!"
        ),
        "invalid_email": "There are clients with invalid emails in the temporary table!",
    },
    "projects": {
        "empty": "No projects were found in the temporary table!",
        "date_range": (
            "There are projects with start date later than end date"
            " or start date earlier than now in the temporary table!"
        ),
        "unknown_client": (
            "There are projects with clients that do not exist in the temporary table!"
        ),
        "duplicate": "There are duplicated projects in the temporary table!",
    },
    "employees": {
        "empty": "No employees were found in the temporary table!",
        "duplicate": "There are employees with duplicated pesels in the temporary table!",
        "unknown_department": (
            "There are employees with departments that do not exist in the temporary table!"
        ),
    },
    "month_work": {
        "empty": "No month work data were found in the temporary table!",
        "missing_employee": "There are employees that do not exist in the temporary table!",
        "duplicate_day": "There are duplicated days in the temporary table!",
        "future_day": "There are days from the future in the temporary table!",
        "outside_month": "There are days that are not from the same month in the temporary table!",
        "unknown_project": "There are projects that do not exist in the temporary table!",
        "excess_hours": "There are hours worked that are more than {limit} in the temporary table!",
        "unknown_employee": "There are pesels of unknown people in the temporary table!",
    },
}

# Load log messages for accepted batches, keyed by feed. A count is appended to each.
LOAD_MESSAGES = {
    "clients": "Added new clients to the table with count: ",
    "projects": "Added new clients to the projects with count: ",
    "employees": "Added new employees to the projects with count: ",
    "month_work": "Added new month work data to the table with count: ",
}

# Placeholder stored instead of a project's delivered description.
NO_DESCRIPTION = "No description"
