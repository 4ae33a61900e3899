-- uses: latest_issuers, issuer_reasons, reason_mix
WITH shares AS (
    SELECT
        issuer_id, denial_reason, denial_rate, appeal_rate, internal_overturn_rate, appealability, effort_hours,
        max(all_reasons) OVER (PARTITION BY issuer_id) AS own_total,
        coalesce(coalesce(denials, 0) / own_total, share_of_denials) AS share
    FROM (
        SELECT *, unnest((SELECT list(denial_reason) FROM reason_mix)) AS denial_reason
        FROM latest_issuers
        WHERE issuer_claims_received_total >= 10000 AND denial_rate + appeal_rate + internal_overturn_rate IS NOT NULL
    )
    JOIN reason_mix USING (denial_reason)
    LEFT JOIN issuer_reasons USING (issuer_id, denial_reason)
), valued AS (
    SELECT *, 184000 * denial_rate * share AS denials,
        greatest(coalesce(denials * appealability - denials * appeal_rate, 0), 0) AS appeal_gap,
        appeal_gap * internal_overturn_rate * 1336.32 * 0.25 * 0.94 AS gross, appeal_gap * effort_hours * 62 AS cost
    FROM shares
)
SELECT
    issuer_id, denial_reason, CASE WHEN own_total > 0 THEN 'issuer' ELSE 'national' END AS mix_source,
    share AS share_of_denials, denials, appeal_gap, CASE WHEN cost > 0 THEN gross / cost END AS appeal_roi,
    coalesce(appeal_roi > 1, false) AS appeal_recommended,
    CASE WHEN appeal_recommended THEN gross - cost ELSE 0 END AS net_recovery_selective
FROM valued
