-- uses: case_reasons, case_priorities
SELECT * FROM (
    SELECT
        kind, case_id, annual_claims, coalesce(sum(denials), 0) AS annual_denials,
        coalesce(sum(net_recovery), 0) AS recovery_blanket,
        sum(net_recovery_selective) AS recovery_selective,
        coalesce(sum(prevention_value), 0) AS prevention_value,
        coalesce(sum(total_opportunity_selective), 0) AS total_opportunity,
        count(*) FILTER (appeal_recommended) AS categories_appeal_positive, count(*) AS categories_total,
        coalesce(sum(prevention_value), 0) / greatest(recovery_selective, 1) AS prevention_to_appeal_ratio
    FROM case_reasons
    WHERE scenario = 'base'
    GROUP BY kind, case_id, annual_claims
) JOIN (
    SELECT kind, case_id, sum(total_opportunity) AS wave1_opportunity,
        string_agg(root_cause, '; ' ORDER BY rank) AS wave1_root_causes
    FROM case_priorities
    WHERE rank <= 2
    GROUP BY ALL
) USING (kind, case_id)
