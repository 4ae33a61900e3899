-- uses: plan_panel
SELECT
    coalesce(plan_year::VARCHAR, 'all') AS plan_year,
    count(*) AS plan_lines, count(*) FILTER (reason_reconciles) AS reconciling,
    count(plan_denials_classified + plan_claims_denied_total) FILTER (NOT reason_reconciles) AS unreconciled,
    count(*) FILTER (plan_denials_classified + plan_claims_denied_total IS NULL) AS not_comparable,
    round_even(1000 * reconciling / nullif(plan_lines, 0), 0) / 10 AS pct
FROM plan_panel
GROUP BY ROLLUP (plan_panel.plan_year)
