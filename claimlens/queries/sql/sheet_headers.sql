SELECT
    file_id, plan_year, row_num AS header_row,
    CASE WHEN plan_year < 2024 THEN 'GEN1' WHEN plan_year = 2024 THEN 'GEN2' ELSE 'GEN3' END AS schema_generation,
    [regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') FOR cell IN cells] AS names
FROM sheet_rows
WHERE row_num <= 6 AND list_contains(names, 'State')
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY row_num) = 1
