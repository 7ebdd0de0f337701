-- The error log of all feeds, apart from its ids, which are arbitrary.
-- uses: gate_verdicts
SELECT feed, batch_id,
       'There is an error in ' || feed || ' data: ' || words || ' in the temporary table!'
           AS description,
       received_at AS logged_at, username, hostname
FROM gate_verdicts JOIN batches USING (batch_id) WHERE status = 1
