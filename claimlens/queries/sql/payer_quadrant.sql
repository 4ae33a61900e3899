-- uses: latest_issuers
SELECT
    issuer_id, issuer_name, state, issuer_claims_received_total AS claims_received, denial_rate,
    internal_overturn_rate AS overturn_rate,
    median(denial_rate) OVER () AS median_denial_rate,
    median(internal_overturn_rate) OVER () AS median_overturn_rate,
    denial_rate > median_denial_rate AND internal_overturn_rate > median_overturn_rate AS priority_target
FROM latest_issuers
WHERE issuer_claims_received_total >= 50000 AND denial_rate + internal_overturn_rate IS NOT NULL
