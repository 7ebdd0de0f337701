-- uses: gate_scorecard
SELECT * FROM gate_scorecard WHERE feed <> 'month_work'
