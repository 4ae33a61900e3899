-- uses: case_reasons
SELECT
    case_id AS scenario_id, denial_reason, provider_id, root_cause, owner, share_of_denials, denials,
    appealable_denials, currently_appealed, appeal_gap, expected_overturned, gross_recovery, appeal_cost,
    net_recovery, appeal_roi, appeal_recommended, preventable_denials, prevention_value, net_recovery_selective,
    total_opportunity, total_opportunity_selective
FROM case_reasons
WHERE kind = 'scenario' AND scenario = 'base'
