-- uses: plan_panel, line_denials
SELECT
    state, experience_year, denial_reason, coalesce(denials, 0) AS denials_observed,
    coalesce(denials, 0) / sum(denials) OVER (PARTITION BY state, experience_year) AS share_of_denials,
    basis_plan_years, root_cause, owner
FROM (
    SELECT *, unnest((SELECT list(denial_reason) FROM reason_taxonomy)) AS denial_reason
    FROM (
        SELECT coalesce(state, 'Unknown') AS state, experience_year,
            count(*) FILTER (reason_reconciles) AS basis_plan_years
        FROM plan_panel GROUP BY ALL
    )
)
JOIN reason_taxonomy USING (denial_reason)
LEFT JOIN (
    SELECT coalesce(state, 'Unknown') AS state, experience_year, denial_reason, sum(denials) AS denials
    FROM line_denials WHERE reason_reconciles GROUP BY ALL
) USING (state, experience_year, denial_reason)
