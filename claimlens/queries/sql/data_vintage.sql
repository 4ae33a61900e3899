-- uses: plan_panel
SELECT
    min(experience_year) AS first_experience_year, max(experience_year) AS last_experience_year,
    count(*) AS plan_lines, count(DISTINCT (plan_year, issuer_id)) AS issuer_years,
    count(DISTINCT issuer_id) AS issuers, count(DISTINCT plan_id) AS plans, count(DISTINCT state) AS states
FROM plan_panel
