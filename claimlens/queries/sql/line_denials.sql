-- uses: plan_panel
FROM (
    SELECT line_id, issuer_id, plan_id, experience_year, state, reason_reconciles, COLUMNS('^den_') FROM plan_panel
) UNPIVOT (denials FOR denial_reason IN (COLUMNS('^den_')))
WHERE denials > 0
