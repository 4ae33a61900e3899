-- uses: sheet_headers
SELECT
    file_id, plan_year, CASE WHEN header_row IS NULL THEN 'no_header' ELSE 'ok' END AS status, header_row,
    [name FOR name IN names IF name <> ''] AS header_names,
    sum((row_num > header_row)::INTEGER)::BIGINT AS body_rows
FROM sheet_rows LEFT JOIN sheet_headers USING (file_id, plan_year)
GROUP BY file_id, plan_year, header_row, names
