-- uses: sheet_headers
SELECT file_id, plan_year, schema_generation, place, source_column, canonical_field
FROM (SELECT *, unnest(names) AS source_column, generate_subscripts(names, 1) AS place FROM sheet_headers)
LEFT JOIN column_map USING (schema_generation, source_column)
WHERE source_column <> ''
