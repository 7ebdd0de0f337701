-- uses: gate_rules, gate_violations, gate_verdicts
SELECT feed, batch_id, rule_order, rule_name, count(details) AS violations,
       rule_name IS NOT DISTINCT FROM failed_rule AS rejects_batch
FROM gate_verdicts JOIN gate_rules USING (feed)
LEFT JOIN gate_violations USING (feed, batch_id, rule_name)
GROUP BY ALL
