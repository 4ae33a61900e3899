-- uses: screened_scenarios, case_totals
SELECT
    scenario_id, s.provider_id, status,
    CASE WHEN status = 'ok' THEN coalesce(asked.total, 0) END AS total_opportunity,
    CASE WHEN status = 'ok' AND p.annual_claims > 0 THEN coalesce(base.total, 0) END AS base_opportunity,
    total_opportunity - base_opportunity AS opportunity_change,
    CASE WHEN base_opportunity IS NOT NULL THEN coalesce(
        len(asked.recommended) + len(base.recommended) - 2 * len(list_intersect(asked.recommended, base.recommended)), 0
    ) END AS flipped_reasons
FROM screened_scenarios AS s
LEFT JOIN provider_profiles AS p ON p.provider_id = s.provider_id
LEFT JOIN (FROM case_totals WHERE kind = 'scenario' AND scenario = 'base') AS asked ON asked.case_id = scenario_id
LEFT JOIN (FROM case_totals WHERE kind = 'provider' AND scenario = 'base') AS base ON base.case_id = s.provider_id
