-- uses: plan_panel, line_denials
SELECT
    denial_reason, coalesce(denials, 0) AS denials_observed,
    coalesce(denials, 0) / sum(denials) OVER () AS share_of_denials,
    (SELECT count(*) FROM plan_panel WHERE reason_reconciles) AS basis_plan_years,
    root_cause, owner, x12_carc_examples, preventability, appealability, effort_hours
FROM reason_taxonomy
LEFT JOIN (SELECT denial_reason, sum(denials) AS denials FROM line_denials WHERE reason_reconciles GROUP BY ALL)
    USING (denial_reason)
