-- uses: finding_counts, claim_value_derivation, national_funnel, reason_mix
-- uses: issuer_scorecard, state_summary, fact_claims_summary, fact_denials
SELECT 'quality_log' AS output_name, 'harmonize' AS stage, 1 AS built_in_run, count(*) + 1 AS row_count
FROM finding_counts
UNION ALL SELECT 'plan_panel', 'harmonize', 1, count(*) FROM plan_panel
UNION ALL SELECT 'issuer_panel', 'harmonize', 1, count(*) FROM issuer_panel
UNION ALL SELECT 'claim_value_derivation', 'price', 1, count(*) FROM claim_value_derivation
UNION ALL SELECT 'national_funnel', 'analyze', 2, count(*) FROM national_funnel
UNION ALL SELECT 'reason_mix', 'analyze', 2, count(*) FROM reason_mix
UNION ALL SELECT 'issuer_scorecard', 'analyze', 2, count(*) FROM issuer_scorecard
UNION ALL SELECT 'state_summary', 'analyze', 2, count(*) FROM state_summary
UNION ALL SELECT 'dim_payer', 'model', 2, count(*) FROM dim_payer
UNION ALL SELECT 'dim_plan', 'model', 2, count(*) FROM dim_plan
UNION ALL SELECT 'fact_claims_summary', 'model', 2, count(*) FROM fact_claims_summary
UNION ALL SELECT 'fact_denials', 'model', 2, count(*) FROM fact_denials
