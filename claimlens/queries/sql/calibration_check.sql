-- uses: case_basis
SELECT case_id AS scenario_id, provider_id, gross_claim_value, denial_write_off, denial_loss_pct_of_revenue,
    0.03::DOUBLE AS benchmark_low, 0.05::DOUBLE AS benchmark_high, calibration_status AS status
FROM case_basis
WHERE kind = 'scenario' AND scenario = 'base'
