-- uses: case_basis, case_reasons
SELECT *, max(total) FILTER (scenario = 'base') OVER (PARTITION BY kind, case_id) AS base_total
FROM case_basis JOIN (
    SELECT kind, case_id, assumption, scenario,
        coalesce(sum(total_opportunity_selective ORDER BY denial_reason), 0) AS total,
        coalesce(list(denial_reason) FILTER (appeal_recommended), []) AS recommended
    FROM case_reasons
    GROUP BY ALL
) USING (kind, case_id, assumption, scenario)
