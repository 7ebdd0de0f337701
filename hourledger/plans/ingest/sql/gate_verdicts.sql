-- uses: batch_sizes, gate_rules, gate_violations
SELECT feed, batch_id, rows_staged, failed_rule, words, (failed_rule IS NOT NULL)::INTEGER AS status
FROM batch_sizes LEFT JOIN (
    SELECT feed, batch_id, arg_min(rule_name, rule_order) AS failed_rule,
           arg_min(words, rule_order) AS words
    FROM gate_violations JOIN gate_rules USING (feed, rule_name) GROUP BY ALL
) USING (feed, batch_id)
