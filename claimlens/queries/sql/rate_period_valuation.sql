-- uses: national_funnel, pooled_funnel, reason_mix
WITH periods AS (
    SELECT experience_year::VARCHAR AS rate_period, denial_rate, resubmission_rate, appeal_rate, internal_overturn_rate
    FROM national_funnel
    UNION ALL
    SELECT 'pooled', denial_rate, resubmission_rate, appeal_rate, overturn_rate FROM pooled_funnel
    WHERE EXISTS (FROM national_funnel)
), per_claim AS (
    SELECT
        *,
        greatest(1 - resubmission_rate * 0.55 - appeal_rate * internal_overturn_rate, 0) AS written_off,
        greatest(denial_rate * share_of_denials * (appealability - appeal_rate), 0)
            * greatest(internal_overturn_rate * 1336.32 * 0.25 * 0.94 - effort_hours * 62, 0) AS recovered,
        denial_rate * share_of_denials * preventability * (1336.32 * 0.25 * written_off + resubmission_rate * 25)
            AS prevented
    FROM (SELECT *, unnest((SELECT list(denial_reason) FROM reason_mix)) AS denial_reason FROM periods)
    JOIN reason_mix USING (denial_reason)
)
SELECT
    provider_id, rate_period, denial_rate, resubmission_rate, appeal_rate, internal_overturn_rate,
    denial_rate + resubmission_rate + appeal_rate + internal_overturn_rate IS NOT NULL AS rates_complete,
    denial_rate * written_off * 0.25 AS denial_loss_pct_of_revenue,
    CASE WHEN denial_loss_pct_of_revenue BETWEEN 0.03 AND 0.05 THEN 'PASS' ELSE 'FAIL' END AS calibration_status,
    coalesce(sum(annual_claims * (recovered + prevented)), 0) AS total_opportunity,
    count(*) FILTER (recovered > 0) AS categories_appeal_positive,
    sum(annual_claims * recovered) AS recovery_selective
FROM (SELECT *, unnest((SELECT list(rate_period) FROM periods)) AS rate_period FROM provider_profiles)
JOIN per_claim USING (rate_period)
WHERE annual_claims > 0
GROUP BY provider_id, rate_period, denial_rate, resubmission_rate, appeal_rate, internal_overturn_rate, written_off
