-- uses: plan_panel
SELECT line_id, 'DQ-004' AS dq_id, plan_year, issuer_id, plan_id, NULL::DOUBLE AS observed, NULL::DOUBLE AS expected
FROM plan_filings ANTI JOIN plan_panel USING (line_id)
UNION ALL
SELECT line_id, 'DQ-006', plan_year, issuer_id, plan_id, plan_denials_classified, plan_claims_denied_total
FROM plan_panel WHERE NOT reason_reconciles AND plan_denials_classified + plan_claims_denied_total IS NOT NULL
UNION ALL
SELECT line_id, 'DQ-007', plan_year, issuer_id, plan_id, plan_claims_denied_total, plan_claims_received_total
FROM plan_panel WHERE plan_claims_received_total >= 100 AND plan_claims_denied_total > plan_claims_received_total
UNION ALL
SELECT line_id, 'DQ-008', plan_year, issuer_id, plan_id, count(*) OVER (PARTITION BY plan_year, plan_id) AS copies, 1
FROM plan_panel QUALIFY copies > 1
