-- uses: filed_cells, plan_panel
WITH reported AS (
    SELECT line_id, list(coalesce(amount, -1) ORDER BY field) AS figures
    FROM filed_cells WHERE field LIKE 'issuer%' GROUP BY line_id
), compared AS (
    SELECT *, figures <> first(figures) OVER (PARTITION BY plan_year, issuer_id ORDER BY line_id) AS deviates
    FROM plan_panel JOIN reported USING (line_id)
)
SELECT
    plan_year, issuer_id, count(*) AS plan_lines, count(*) FILTER (deviates) AS deviating_lines,
    first(issuer_claims_received_total ORDER BY line_id) AS issuer_received,
    coalesce(sum(plan_claims_received_total), 0) AS plan_received,
    plan_received / nullif(issuer_received, 0) AS plan_coverage,
    issuer_received IS NULL AND count(issuer_claims_received_total) > 0 AS first_line_hides
FROM compared
GROUP BY plan_year, issuer_id
