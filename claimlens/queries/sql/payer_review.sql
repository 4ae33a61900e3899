-- uses: denied_claim_ledger, issuer_scorecard
WITH pairs AS (
    SELECT
        provider_id, issuer_id, count(*) AS denied_claims, sum(denied_amount) AS denied_amount,
        sum(recovered_amount) AS recovered_amount, count(*) FILTER (appeals > 0) AS appealed,
        count(*) FILTER (outcome = 'overturned') AS overturned,
        first(root_cause ORDER BY of_cause DESC, root_cause) AS top_root_cause
    FROM (SELECT *, count(*) OVER (PARTITION BY provider_id, issuer_id, root_cause) AS of_cause FROM denied_claim_ledger)
    WHERE provider_id IS NOT NULL AND issuer_id IS NOT NULL
    GROUP BY ALL
), rated AS (
    SELECT *, denial_rate > median(denial_rate) OVER () AS high_denial FROM issuer_scorecard
)
SELECT
    provider_id, issuer_id, denied_claims, denied_amount, recovered_amount,
    row_number() OVER (provider ORDER BY round(denied_amount - recovered_amount, 2) DESC, issuer_id) AS review_rank,
    top_root_cause,
    CASE WHEN appealed >= 10 THEN overturned / appealed END AS overturn_rate,
    CASE WHEN sum(appealed) OVER others >= 10 THEN sum(overturned) OVER others / sum(appealed) OVER others END
        AS others_overturn_rate,
    issuer_name, denial_rate, pct_denial_rate, appeal_target_score, high_denial,
    sum(denied_claims * high_denial::INTEGER) OVER provider
        / sum(denied_claims) FILTER (high_denial IS NOT NULL) OVER provider AS provider_high_share,
    (
        SELECT sum(issuer_claims_denied_total * high_denial::INTEGER) / nullif(sum(issuer_claims_denied_total), 0)
        FROM rated WHERE high_denial IS NOT NULL
    ) AS market_high_share
FROM pairs LEFT JOIN rated USING (issuer_id)
WINDOW provider AS (PARTITION BY provider_id),
    others AS (PARTITION BY issuer_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
