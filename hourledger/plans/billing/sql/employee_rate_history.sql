-- uses: announced_rates
SELECT pesel, valid_from, lead(valid_from) OVER (PARTITION BY pesel ORDER BY valid_from) AS valid_to,
       rate AS salary_per_hour
FROM (
    FROM announced_rates
    QUALIFY rate IS DISTINCT FROM lag(rate) OVER (PARTITION BY pesel ORDER BY valid_from)
)
