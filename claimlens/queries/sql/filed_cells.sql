-- uses: filed_lines
WITH cells AS (
    FROM (SELECT line_id, plan_year, COLUMNS('^(issuer|plan)_claims|_appeals_|^den_|^avg_') FROM filed_lines)
    UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE (line_id, plan_year))))
)
SELECT
    * EXCLUDE (bare, digits, parsed),
    CASE
        WHEN bare = '*' THEN 'not_available'
        WHEN bare = '**' THEN 'suppressed_small_cell'
        WHEN bare = '***' THEN 'not_required'
        WHEN upper(bare) IN ('N/A', 'NA') THEN 'not_applicable'
        WHEN bare IN ('', 'nan', 'NaN', 'None') THEN 'blank'
    END AS flag,
    CASE WHEN isfinite(parsed) THEN parsed END AS number,
    CASE WHEN isfinite(parsed) AND parsed >= 0 THEN parsed END AS amount
FROM (
    SELECT
        *,
        regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS bare,
        regexp_replace(regexp_replace(cell, '[,$"%]', '', 'g'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS digits,
        CASE WHEN regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(digits AS DOUBLE) END AS parsed
    FROM cells
)
