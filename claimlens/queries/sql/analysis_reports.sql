-- uses: case_basis, case_priorities
SELECT root_cause, owner, denials, net_recovery_selective, prevention_value, total_opportunity, priority_score, rank,
    wave, avg_allowed_amount_per_claim AS claim_value, rate_basis_year, calibration_status
FROM case_priorities JOIN case_basis USING (kind, case_id)
WHERE kind = 'standard' AND scenario = 'base'
