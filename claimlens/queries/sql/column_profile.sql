-- uses: plan_panel, issuer_panel
WITH counted AS (
    SELECT 'plan' AS panel, field, (SELECT count(*) FROM plan_panel) AS panel_rows, non_null
    FROM (SELECT count(COLUMNS(* EXCLUDE (line_id))) FROM plan_panel) UNPIVOT (non_null FOR field IN (COLUMNS(*)))
    UNION ALL
    SELECT 'issuer', field, (SELECT count(*) FROM issuer_panel), non_null
    FROM (SELECT count(COLUMNS(*)) FROM issuer_panel) UNPIVOT (non_null FOR field IN (COLUMNS(*)))
)
SELECT
    panel, field,
    CASE
        WHEN field IN ('plan_year', 'experience_year') THEN 'int'
        WHEN field IN ('issuer_id', 'plan_count') THEN 'bigint'
        WHEN field = 'reason_reconciles' THEN 'boolean'
        WHEN regexp_matches(field, '^(issuer|plan)_claims|_appeals_|^den_|^avg_|_rate|_classified') THEN 'double'
        ELSE 'string'
    END AS dtype,
    panel_rows, non_null, non_null / nullif(panel_rows, 0) AS populated
FROM counted
