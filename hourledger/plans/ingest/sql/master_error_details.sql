-- uses: error_log_details
SELECT * FROM error_log_details WHERE feed <> 'month_work'
