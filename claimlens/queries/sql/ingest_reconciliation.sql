-- uses: header_detect, sheet_columns, schema_map
SELECT
    file_id, plan_year, schema_generation, body_rows AS source_rows,
    (SELECT count(*) FROM schema_map WHERE schema_map.file_id = c.file_id) AS rows_after_footer_drop,
    count(*) FILTER (canonical_field IS NULL) AS unmapped_source_columns,
    coalesce(string_agg(source_column, '; ' ORDER BY place) FILTER (canonical_field IS NULL), '') AS unmapped_list
FROM sheet_columns AS c JOIN header_detect USING (file_id, plan_year)
GROUP BY file_id, plan_year, schema_generation, body_rows
