-- uses: typed_employees
SELECT pesel, received_at::DATE AS valid_from, rate
FROM typed_employees JOIN batches USING (batch_id) WHERE pesel IS NOT NULL AND rate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pesel, valid_from ORDER BY batch_id DESC, row_id DESC) = 1
