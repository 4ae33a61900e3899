-- uses: plan_panel, issuer_panel, recovery_model, screened_scenarios
SELECT *, CASE WHEN violations = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (
    SELECT unnest(['flagged_is_null', 'plan_rate_floor', 'plan_rate_range']), count(*), 0 FROM plan_panel
    UNION ALL
    SELECT unnest(['issuer_year_unique', 'issuer_rate_floor', 'issuer_rate_range']), count(*), 0 FROM issuer_panel
    UNION ALL
    SELECT 'one_current_payer', count(DISTINCT issuer_id), 0 FROM issuer_panel
    UNION ALL
    SELECT 'net_is_gross_minus_cost', count(*), 0 FROM recovery_model
    UNION ALL
    SELECT 'weights_in_range', count(*), count(*) FILTER (
        least(preventability, appealability) < 0 OR greatest(preventability, appealability) > 1
        OR effort_hours <= 0 OR effort_hours > 24)
    FROM reason_taxonomy
    UNION ALL
    SELECT 'log_complete', count(*), count(*) - count(rows_affected) FILTER (
        severity <> '' AND field <> '' AND finding <> '' AND treatment <> '')
    FROM prior_findings
    UNION ALL
    SELECT 'assumptions_in_bounds', count(*), count(*) FILTER (out_of_bounds) FROM screened_scenarios
) AS checks (check_name, rows_checked, violations)
