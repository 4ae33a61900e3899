-- uses: filed_lines, plan_panel
SELECT
    plan_year, count(*) AS plan_lines, count(*) FILTER (reason_reconciles) AS reconciling_lines,
    count(*) FILTER (place = 1) AS issuer_years,
    coalesce(sum(issuer_claims_received_total) FILTER (place = 1), 0) AS claims_received,
    coalesce(sum(issuer_claims_denied_total) FILTER (place = 1), 0) AS claims_denied,
    plan_year = max(newest) AS reloaded
FROM (
    SELECT *, row_number() OVER (PARTITION BY plan_year, issuer_id ORDER BY line_id) AS place
    FROM plan_panel
    JOIN (SELECT line_id, received_at, max(plan_year) OVER () AS newest FROM filed_lines) USING (line_id)
    WHERE plan_year = newest OR year(received_at) < newest
)
GROUP BY plan_year
