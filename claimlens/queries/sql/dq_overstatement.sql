-- uses: plan_panel
SELECT
    coalesce(plan_year::VARCHAR, 'all') AS plan_year,
    count(*) AS plan_lines, count(*) FILTER (place = 1) AS issuer_years,
    coalesce(sum(issuer_claims_received_total), 0) AS naive_claims,
    coalesce(sum(issuer_claims_received_total) FILTER (place = 1), 0) AS true_claims,
    naive_claims / greatest(true_claims, 1) AS overstatement
FROM (SELECT *, row_number() OVER (PARTITION BY plan_year, issuer_id ORDER BY line_id) AS place FROM plan_panel) AS p
GROUP BY ROLLUP (p.plan_year)
