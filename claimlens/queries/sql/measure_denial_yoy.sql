-- uses: issuer_panel, dim_payer
WITH rates AS (
    SELECT issuer_id, experience_year,
        issuer_claims_denied_total / nullif(issuer_claims_received_total, 0) AS denial_rate
    FROM issuer_panel
)
SELECT issuer_id, experience_year, issuer_name, denial_rate, prior_denial_rate,
    denial_rate - prior_denial_rate AS denial_rate_yoy
FROM rates
JOIN (FROM dim_payer WHERE is_current) USING (issuer_id)
LEFT JOIN (SELECT issuer_id, experience_year + 1 AS experience_year, denial_rate AS prior_denial_rate FROM rates)
    USING (issuer_id, experience_year)
