-- uses: issuer_panel
SELECT
    state, count(denied / nullif(received, 0)) AS rated_payers, sum(received) AS claims_received,
    sum(denied) / nullif(claims_received, 0) AS denial_rate,
    median(denied / nullif(received, 0)) AS median_payer_denial_rate,
    denial_rate - median_payer_denial_rate AS excess_denial_rate, excess_denial_rate * claims_received AS excess_denials
FROM (
    SELECT state, issuer_id, sum(issuer_claims_received_total) AS received, sum(issuer_claims_denied_total) AS denied
    FROM issuer_panel WHERE state IS NOT NULL GROUP BY ALL
)
GROUP BY state
