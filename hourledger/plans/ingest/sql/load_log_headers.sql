-- The load log of all feeds, apart from its ids, which are arbitrary.
-- uses: gate_verdicts, added_rows
SELECT feed, batch_id,
       CASE feed WHEN 'clients' THEN 'Added new clients to the table'
                 WHEN 'projects' THEN 'Added new clients to the projects'
                 WHEN 'employees' THEN 'Added new employees to the projects'
                 ELSE 'Added new month work data to the table' END
           || ' with count: ' || count(DISTINCT counted) AS description,
       received_at AS logged_at, username, hostname
FROM gate_verdicts JOIN batches USING (batch_id) LEFT JOIN added_rows USING (feed, batch_id)
WHERE status = 0 GROUP BY feed, batch_id, received_at, username, hostname
