-- uses: sheet_headers, sheet_columns
WITH aliases (schema_generation, source_column, alias_field) AS (VALUES
    ('GEN1', 'Plan_Number_Claims_Denied_Out_of_Network', 'den_out_of_network'),
    ('GEN1', 'Average Monthly Enrollment', 'avg_monthly_enrollment'),
    ('GEN2', 'Plan_Number_Claims_Denied_Not_Medically_Necessary_Excluding_Behavioral_Health', 'den_med_nec_other')
), places AS (
    SELECT file_id, aliased, field, min(place) AS place
    FROM (
        SELECT *, unnest([false, true]) AS aliased,
            unnest([canonical_field, coalesce(canonical_field, alias_field)]) AS field
        FROM sheet_columns LEFT JOIN aliases USING (schema_generation, source_column)
    )
    GROUP BY ALL
), body AS (
    SELECT
        file_id, row_num, plan_year, aliased, field, cells[place] AS cell,
        regexp_replace(regexp_replace(cell, '[,$"%]', '', 'g'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS digits,
        CASE WHEN regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(digits AS DOUBLE) END AS parsed,
        CASE WHEN isfinite(parsed) AND parsed >= 0 THEN parsed END AS amount
    FROM sheet_rows JOIN sheet_headers USING (file_id, plan_year) JOIN places USING (file_id)
    WHERE row_num > header_row
), kept AS (
    SELECT
        plan_year, aliased,
        sum(amount) FILTER (starts_with(field, 'den_')) AS classified,
        coalesce(
            sum(amount) FILTER (field = 'plan_claims_denied_total'),
            sum(amount) FILTER (field IN ('plan_claims_denied_in', 'plan_claims_denied_out'))
        ) AS denied,
        abs(classified - denied) <= 0.02::DOUBLE * greatest(denied, 1) AS reconciles,
        sum(amount) FILTER (field = 'avg_monthly_enrollment') AS enrollment
    FROM body
    GROUP BY file_id, row_num, plan_year, aliased
    HAVING count(*) FILTER (field IN ('issuer_id', 'plan_id') AND cell <> '') = 2
)
SELECT
    plan_year, count(*) FILTER (NOT aliased) AS kept_rows,
    coalesce(sum(classified) FILTER (NOT aliased), 0) AS classified_before,
    coalesce(sum(classified) FILTER (aliased), 0) AS classified_after,
    count(*) FILTER (reconciles AND NOT aliased) AS reconciling_before,
    count(*) FILTER (reconciles AND aliased) AS reconciling_after,
    count(enrollment) FILTER (NOT aliased) AS enrolled_before,
    count(enrollment) FILTER (aliased) AS enrolled_after
FROM kept
GROUP BY plan_year
