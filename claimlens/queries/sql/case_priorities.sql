-- uses: case_reasons
WITH sums AS (
    SELECT
        kind, case_id, root_cause, owner, provider_id, appeal_cost_per_hour,
        coalesce(sum(denials), 0) AS denials,
        coalesce(sum(appeal_gap), 0) AS appeal_gap,
        coalesce(sum(expected_overturned), 0) AS expected_overturned,
        coalesce(sum(appeal_cost), 0) AS appeal_cost,
        coalesce(sum(net_recovery), 0) AS net_recovery,
        coalesce(sum(net_recovery_selective), 0) AS net_recovery_selective,
        coalesce(sum(prevention_value), 0) AS prevention_value,
        coalesce(sum(total_opportunity_selective), 0) AS total_opportunity,
        bool_or(appeal_recommended) AS appeal_recommended
    FROM case_reasons
    WHERE scenario = 'base'
    GROUP BY ALL
), causes AS (
    SELECT * EXCLUDE (appeal_cost_per_hour), expected_overturned / nullif(appeal_gap, 0) AS recovery_probability,
        coalesce(recovery_probability, 0) AS chance, appeal_cost / appeal_cost_per_hour AS effort_hours
    FROM sums
), scored AS (
    SELECT
        * EXCLUDE (chance),
        CASE WHEN max(total_opportunity) OVER one_case - min(total_opportunity) OVER one_case
                <= 1e-12 * max(abs(total_opportunity)) OVER one_case THEN 0.5
            ELSE (total_opportunity - min(total_opportunity) OVER one_case)
                / (max(total_opportunity) OVER one_case - min(total_opportunity) OVER one_case) END AS value_score,
        1 - CASE WHEN max(effort_hours) OVER one_case - min(effort_hours) OVER one_case
                <= 1e-12 * max(abs(effort_hours)) OVER one_case THEN 0.5
            ELSE (effort_hours - min(effort_hours) OVER one_case)
                / (max(effort_hours) OVER one_case - min(effort_hours) OVER one_case) END AS ease_score,
        CASE WHEN max(chance) OVER one_case - min(chance) OVER one_case
                <= 1e-12 * max(abs(chance)) OVER one_case THEN 0.5
            ELSE (chance - min(chance) OVER one_case)
                / (max(chance) OVER one_case - min(chance) OVER one_case) END AS prob_score,
        0.55 * value_score + 0.25 * prob_score + 0.20 * ease_score AS priority_score
    FROM causes
    WINDOW one_case AS (PARTITION BY kind, case_id)
)
SELECT
    *,
    (row_number() OVER (PARTITION BY kind, case_id ORDER BY priority_score DESC, root_cause, owner))::INTEGER AS rank,
    CASE WHEN rank <= 2 THEN 'Wave 1 (0-90 days)' WHEN rank <= 4 THEN 'Wave 2 (90-180 days)'
        ELSE 'Wave 3 (180+ days)' END AS wave
FROM scored
