-- uses: load_outcomes
SELECT * EXCLUDE (feed) FROM load_outcomes WHERE feed = 'clients'
