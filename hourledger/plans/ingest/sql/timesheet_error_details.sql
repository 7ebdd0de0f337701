-- uses: error_log_details
SELECT * EXCLUDE (feed) FROM error_log_details WHERE feed = 'month_work'
