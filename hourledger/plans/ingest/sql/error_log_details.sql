-- uses: gate_verdicts, gate_violations
SELECT * FROM (
    SELECT feed, batch_id, failed_rule, unnest(details) AS detail
    FROM gate_violations JOIN gate_verdicts USING (feed, batch_id) WHERE rule_name = failed_rule
) WHERE detail IS NOT NULL
