-- uses: data_vintage, pooled_funnel, reason_mix, case_basis, case_opportunities, case_ranges
SELECT
    (SELECT issuers FROM data_vintage) AS issuers,
    (SELECT plan_lines FROM data_vintage) AS plan_lines,
    (SELECT denial_rate FROM pooled_funnel) AS pooled_denial_rate,
    (SELECT overturn_rate FROM pooled_funnel) AS pooled_overturn_rate,
    (SELECT resubmission_rate FROM pooled_funnel) AS pooled_resubmission_rate,
    rate_basis_year AS basis_year, denial_rate AS latest_denial_rate, internal_overturn_rate AS latest_overturn_rate,
    (SELECT share_of_denials FROM reason_mix WHERE denial_reason = 'den_other') AS unclassified_share,
    (
        SELECT array_to_string(list(denial_reason ORDER BY denials_observed DESC, denial_reason)[:3], ',')
        FROM reason_mix WHERE denial_reason <> 'den_other'
    ) AS top_classified,
    total_opportunity, wave1_opportunity, prevention_to_appeal_ratio, range_low, range_high, most_sensitive_assumption,
    calibration_status
FROM case_basis JOIN case_opportunities USING (kind, case_id) JOIN case_ranges USING (kind, case_id)
WHERE kind = 'standard' AND scenario = 'base'
