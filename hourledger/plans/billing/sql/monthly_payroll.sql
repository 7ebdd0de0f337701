-- uses: pay_lines
SELECT * EXCLUDE (month, client_id) FROM pay_lines
