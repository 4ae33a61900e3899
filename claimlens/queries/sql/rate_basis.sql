-- uses: case_basis
SELECT
    case_id AS scenario_id, provider_id, annual_claims, avg_allowed_amount_per_claim, appeal_cost_per_hour,
    collection_rate_on_overturn, resubmission_success_rate, rework_touch_cost, denial_value_at_risk_share,
    rate_basis_year, denial_rate, resubmission_rate, appeal_rate, internal_overturn_rate, total_denials,
    write_off_share, at_risk_per_denial
FROM case_basis
WHERE kind = 'scenario' AND scenario = 'base'
