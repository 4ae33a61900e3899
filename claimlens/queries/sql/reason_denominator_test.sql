-- uses: plan_panel
SELECT
    plan_year, candidate, count(classified - figure) AS comparable,
    count(*) FILTER (abs(classified - figure) <= 0.02::DOUBLE * greatest(figure, 1)) AS matching,
    matching / nullif(comparable, 0) AS match_share,
    median(abs(classified - figure)) AS median_gap
FROM (SELECT plan_year, plan_denials_classified AS classified, COLUMNS('_claims_denied_') FROM plan_panel)
UNPIVOT INCLUDE NULLS (figure FOR candidate IN (
    plan_claims_denied_total, plan_claims_denied_in, plan_claims_denied_out, issuer_claims_denied_total
))
GROUP BY plan_year, candidate
