-- uses: plan_panel
SELECT
    plan_year, plan_id, count(*) AS merged_lines,
    first(issuer_id ORDER BY line_id) AS issuer_id,
    first(state ORDER BY line_id) AS state,
    sum(plan_claims_received_total) AS claims_received,
    sum(plan_claims_denied_total) AS claims_denied,
    sum(plan_denials_classified) AS denials_classified,
    coalesce(abs(denials_classified - claims_denied) <= 0.02::DOUBLE * greatest(claims_denied, 1), false)
        AS reason_reconciles,
    CASE WHEN claims_received >= 100 AND claims_denied <= claims_received THEN claims_denied / claims_received END
        AS denial_rate
FROM plan_panel
GROUP BY plan_year, plan_id
