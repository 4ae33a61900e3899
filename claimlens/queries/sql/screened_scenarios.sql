WITH scenarios AS (
    SELECT DISTINCT scenario_id, provider_id, annual_claims AS own_claims, [
        CASE WHEN isfinite(value) THEN value END FOR value IN [
            avg_allowed_amount_per_claim, appeal_cost_per_hour, collection_rate_on_overturn,
            resubmission_success_rate, rework_touch_cost, denial_value_at_risk_share
        ]
    ] AS given
    FROM provider_scenarios
)
SELECT
    scenario_id, s.provider_id, given, coalesce(own_claims, annual_claims) AS claims,
    coalesce(NOT (
        given[1] BETWEEN 1002 AND 1737
        AND given[2] BETWEEN 45 AND 90
        AND given[3] BETWEEN 0.85 AND 0.99
        AND given[4] BETWEEN 0.4 AND 0.7
        AND given[5] BETWEEN 12 AND 45
        AND given[6] BETWEEN 0.15 AND 0.4
    ), false) AS out_of_bounds,
    CASE
        WHEN p.provider_id IS NULL THEN 'unknown_provider'
        WHEN out_of_bounds OR own_claims NOT BETWEEN 10000 AND 5000000 THEN 'out_of_range'
        WHEN claims > 0 THEN 'ok'
        ELSE 'no_volume'
    END AS status
FROM scenarios AS s LEFT JOIN provider_profiles AS p ON s.provider_id = p.provider_id
