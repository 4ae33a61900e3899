-- uses: filed_lines, filed_cells, dq_plan_exceptions
SELECT 'DQ-001' AS dq_id, plan_year::VARCHAR AS plan_year, field, 'Medium' AS severity, count(*) AS rows_affected
FROM filed_cells WHERE flag IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'DQ-002', plan_year::VARCHAR, field, 'High', count(*) FROM filed_cells WHERE number < 0 GROUP BY ALL
UNION ALL
SELECT dq_id, CASE WHEN dq_id = 'DQ-004' THEN plan_year::VARCHAR ELSE 'all' END, field, severity, count(*)
FROM dq_plan_exceptions JOIN (VALUES
    ('DQ-004', 'issuer_id / plan_id', 'Low'),
    ('DQ-006', 'plan_denials_classified vs plan_claims_denied_total', 'High'),
    ('DQ-007', 'denial_rate', 'High'),
    ('DQ-008', 'plan_year + plan_id', 'Medium')
) AS kinds (dq_id, field, severity) USING (dq_id)
GROUP BY ALL
UNION ALL
SELECT 'DQ-009', 'all', 'issuer_claims_* (denormalization)', 'Critical', count(*) FROM filed_lines
