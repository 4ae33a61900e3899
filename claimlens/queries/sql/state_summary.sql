-- uses: latest_issuers
SELECT
    state, experience_year, count(*) AS issuers,
    coalesce(sum(issuer_claims_received_total), 0) AS claims_received,
    coalesce(sum(issuer_claims_denied_total), 0) AS claims_denied,
    coalesce(sum(issuer_internal_appeals_filed), 0) AS appeals_filed,
    coalesce(sum(issuer_internal_appeals_overturned), 0) AS appeals_overturned,
    claims_denied / nullif(claims_received, 0) AS denial_rate,
    appeals_filed / nullif(claims_denied, 0) AS appeal_rate,
    appeals_overturned / nullif(appeals_filed, 0) AS overturn_rate
FROM latest_issuers
WHERE state IS NOT NULL
GROUP BY state, experience_year
