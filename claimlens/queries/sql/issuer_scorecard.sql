-- uses: latest_issuers
SELECT
    issuer_id, experience_year, issuer_name, state, plan_count,
    issuer_claims_received_total, issuer_claims_denied_total,
    issuer_internal_appeals_filed, denial_rate, appeal_rate, internal_overturn_rate, external_overturn_rate,
    CASE WHEN denial_rate IS NOT NULL THEN
        (rank() OVER (ORDER BY denial_rate) + count(*) OVER (ORDER BY denial_rate))
        / 2 / count(denial_rate) OVER () END AS pct_denial_rate,
    CASE WHEN appeal_rate IS NOT NULL THEN
        (rank() OVER (ORDER BY appeal_rate) + count(*) OVER (ORDER BY appeal_rate))
        / 2 / count(appeal_rate) OVER () END AS pct_appeal_rate,
    CASE WHEN internal_overturn_rate IS NOT NULL THEN
        (rank() OVER (ORDER BY internal_overturn_rate) + count(*) OVER (ORDER BY internal_overturn_rate))
        / 2 / count(internal_overturn_rate) OVER () END AS pct_overturn_rate,
    denial_rate - median(denial_rate) OVER () AS excess_denial_rate,
    excess_denial_rate * issuer_claims_received_total AS excess_denials_vs_median,
    coalesce(pct_denial_rate, 0) * coalesce(pct_overturn_rate, 0) AS appeal_target_score
FROM latest_issuers
WHERE issuer_claims_received_total >= 10000
