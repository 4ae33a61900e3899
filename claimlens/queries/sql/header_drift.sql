-- uses: sheet_columns
WITH uses AS (
    SELECT plan_year, source_column AS header_name, count(DISTINCT file_id) AS n FROM sheet_columns GROUP BY ALL
), compared AS (
    SELECT plan_year, header_name, coalesce(n, 0) AS files, coalesce(n_prior, 0) AS files_prior
    FROM uses FULL JOIN (SELECT plan_year + 1 AS plan_year, header_name, n AS n_prior FROM uses)
        USING (plan_year, header_name)
)
SELECT
    compared.*, CASE WHEN files_prior = 0 THEN 'added' WHEN files = 0 THEN 'dropped' ELSE 'kept' END AS drift,
    canonical_field
FROM compared LEFT JOIN column_map ON source_column = header_name
    AND schema_generation = CASE WHEN plan_year < 2024 THEN 'GEN1' WHEN plan_year = 2024 THEN 'GEN2' ELSE 'GEN3' END
WHERE plan_year IN (SELECT plan_year FROM uses) AND plan_year - 1 IN (SELECT plan_year FROM uses)
