-- uses: case_basis, reason_mix
SELECT
    *,
    total_denials * share_of_denials AS denials,
    denials * appealability AS appealable_denials,
    denials * appeal_rate AS currently_appealed,
    CASE WHEN appealable_denials > currently_appealed THEN appealable_denials - currently_appealed ELSE 0 END
        AS appeal_gap,
    appeal_gap * internal_overturn_rate AS expected_overturned,
    expected_overturned * at_risk_per_denial * collection_rate_on_overturn AS gross_recovery,
    appeal_gap * effort_hours * appeal_cost_per_hour AS appeal_cost,
    gross_recovery - appeal_cost AS net_recovery,
    CASE WHEN appeal_cost > 0 THEN gross_recovery / appeal_cost END AS appeal_roi,
    coalesce(appeal_roi > 1, false) AS appeal_recommended,
    denials * preventability AS preventable_denials,
    preventable_denials * (at_risk_per_denial * write_off_share + resubmission_rate * rework_touch_cost)
        AS prevention_value,
    CASE WHEN appeal_recommended THEN net_recovery ELSE 0 END AS net_recovery_selective,
    net_recovery + prevention_value AS total_opportunity,
    net_recovery_selective + prevention_value AS total_opportunity_selective
FROM (SELECT *, unnest((SELECT list(denial_reason) FROM reason_mix)) AS denial_reason FROM case_basis)
JOIN reason_mix USING (denial_reason)
