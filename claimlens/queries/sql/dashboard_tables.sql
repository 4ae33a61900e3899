-- uses: latest_issuers, finding_counts
SELECT
    session, issuer_id, min_claims,
    row_number() OVER (PARTITION BY session ORDER BY denial_rate DESC, issuer_id) AS position,
    issuer_name, state, plan_count, issuer_claims_received_total AS claims_received,
    issuer_claims_denied_total AS claims_denied, 100 * denial_rate AS denial_rate_pct,
    100 * appeal_rate AS appeal_rate_pct, 100 * internal_overturn_rate AS overturn_pct,
    100 * median(denial_rate) OVER cohort AS median_denial_rate_pct,
    100 * median(internal_overturn_rate) OVER cohort AS median_overturn_pct,
    denial_rate > median(denial_rate) OVER cohort
        AND internal_overturn_rate > median(internal_overturn_rate) OVER cohort AS priority_target,
    (SELECT count(*) FROM finding_counts WHERE list_contains(severities, severity)) AS findings_shown
FROM latest_issuers JOIN (VALUES
    ('default', 50000, ['Critical', 'High', 'Medium', 'Low']),
    ('wide', 10000, ['Critical', 'High']),
    ('narrow', 2000000, ['Medium', 'Low'])
) AS sessions (session, min_claims, severities) ON issuer_claims_received_total >= min_claims
WHERE denial_rate + internal_overturn_rate IS NOT NULL
WINDOW cohort AS (PARTITION BY session)
