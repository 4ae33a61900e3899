-- uses: case_reasons
WITH moved AS (
    SELECT
        *,
        CASE WHEN weight = 'preventability' THEN least(base_weight * factor, 1) ELSE preventability END AS preventable,
        CASE WHEN weight = 'appealability' THEN least(base_weight * factor, 1) ELSE appealability END AS appealable,
        CASE WHEN weight = 'effort_hours' THEN base_weight * factor ELSE effort_hours END AS effort,
        greatest(denials * (appealable - appeal_rate), 0) * greatest(
            internal_overturn_rate * at_risk_per_denial * collection_rate_on_overturn
            - effort * appeal_cost_per_hour, 0)
        + denials * preventable * (at_risk_per_denial * write_off_share + resubmission_rate * rework_touch_cost)
        - total_opportunity_selective AS change
    FROM (
        SELECT *, unnest([0.8, 1.2]) AS factor
        FROM (
            SELECT *, unnest(['preventability', 'appealability', 'effort_hours']) AS weight,
                unnest([preventability, appealability, effort_hours]) AS base_weight
            FROM case_reasons
            WHERE kind = 'provider' AND scenario = 'base'
        )
    )
)
SELECT provider_id, denial_reason, weight, base_weight,
    coalesce(sum(change) FILTER (factor < 1), 0) AS change_low,
    coalesce(sum(change) FILTER (factor > 1), 0) AS change_high
FROM moved
GROUP BY ALL
