-- uses: case_reasons
SELECT
    case_id AS scenario_id, provider_id, denial_reason, appeal_roi,
    effort_hours * appeal_cost_per_hour
        / nullif(internal_overturn_rate * denial_value_at_risk_share * collection_rate_on_overturn, 0)
        AS min_claim_value,
    appeal_cost / (appeal_gap * at_risk_per_denial * collection_rate_on_overturn) AS min_overturn_rate,
    gross_recovery / (appeal_gap * effort_hours) AS max_cost_per_hour,
    gross_recovery / (appeal_gap * appeal_cost_per_hour) AS max_effort_hours
FROM case_reasons
WHERE kind = 'scenario' AND scenario = 'base' AND appeal_roi IS NOT NULL
