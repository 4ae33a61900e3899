-- uses: sheet_columns, ingest_reconciliation, reason_names
SELECT file_id, 'DQ-003' AS dq_id, string_agg(source_column, ', ' ORDER BY place) AS field, plan_year,
    'High' AS severity, source_rows AS rows_affected
FROM sheet_columns JOIN ingest_reconciliation USING (file_id, plan_year)
WHERE source_column LIKE '%"'
GROUP BY file_id, plan_year, source_rows
UNION ALL
SELECT file_id, 'DQ-005', denial_reason, plan_year, 'Medium', rows_after_footer_drop
FROM (SELECT *, unnest((SELECT list(denial_reason) FROM reason_names)) AS denial_reason FROM ingest_reconciliation) AS f
WHERE NOT EXISTS (FROM sheet_columns AS c WHERE c.file_id = f.file_id AND canonical_field = denial_reason)
