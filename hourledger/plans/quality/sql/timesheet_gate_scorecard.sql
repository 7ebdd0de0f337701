-- uses: gate_scorecard
SELECT * EXCLUDE (feed) FROM gate_scorecard WHERE feed = 'month_work'
