-- uses: filed_lines
SELECT DISTINCT plan_year - 2 AS date_key, plan_year - 2 AS experience_year, plan_year AS plan_year_file,
    plan_year = max(plan_year) OVER () AS is_latest
FROM filed_lines
