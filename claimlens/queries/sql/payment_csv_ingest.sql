WITH split AS (
    SELECT *, [
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(
            CASE WHEN line_num = 1 THEN ltrim(line_text, chr(65279)) ELSE line_text END || ',',
            '((?:"[^"]*"|[^,"])*),', 1)
    ] AS fields
    FROM payment_csv_lines
), headers AS (
    SELECT file_id, [lower(name) FOR name IN fields] AS names FROM split WHERE line_num = 1
), needs (setting, needed) AS (VALUES
    ('inpatient', ['tot_dschrgs', 'avg_tot_pymt_amt']),
    ('outpatient_procedural', ['capc_srvcs', 'avg_mdcr_alowd_amt', 'apc_cd']),
    ('professional', ['tot_srvcs', 'tot_mdcr_alowd_amt'])
), picked AS (
    SELECT *, [fields[list_position(names, name)] FOR name IN needed] AS cells
    FROM split LEFT JOIN headers USING (file_id) LEFT JOIN needs USING (setting)
    WHERE line_num > 1 AND line_text <> ''
), typed AS (
    SELECT *, [
        CASE WHEN regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(digits AS DOUBLE) END
        FOR digits IN [regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') FOR cell IN cells]
    ] AS numbers
    FROM picked
)
SELECT
    file_id, line_num, setting,
    CASE
        WHEN names IS NULL OR NOT list_has_all(names, needed) THEN 'bad_header'
        WHEN len(fields) <> len(names) THEN 'malformed'
        WHEN isfinite(numbers[1]) AND isfinite(numbers[2]) AND cells[3] IS DISTINCT FROM '' THEN 'ok'
        ELSE 'unusable'
    END AS status,
    CASE WHEN status = 'ok' THEN numbers[1] END AS volume,
    CASE WHEN status = 'ok' THEN numbers[2] END AS dollars
FROM typed
