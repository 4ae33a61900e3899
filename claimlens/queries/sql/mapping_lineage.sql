-- uses: sheet_columns
SELECT
    canonical_field,
    coalesce(string_agg(DISTINCT source_column, ' / ' ORDER BY source_column)
        FILTER (schema_generation = 'GEN1'), '—') AS gen1,
    coalesce(string_agg(DISTINCT source_column, ' / ' ORDER BY source_column)
        FILTER (schema_generation = 'GEN2'), '—') AS gen2,
    coalesce(string_agg(DISTINCT source_column, ' / ' ORDER BY source_column)
        FILTER (schema_generation = 'GEN3'), '—') AS gen3,
    count(DISTINCT file_id) AS files
FROM (SELECT DISTINCT canonical_field FROM column_map) LEFT JOIN sheet_columns USING (canonical_field)
GROUP BY canonical_field
