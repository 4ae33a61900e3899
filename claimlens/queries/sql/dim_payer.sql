-- uses: issuer_panel
WITH years AS (
    SELECT issuer_id, experience_year, state,
        regexp_replace(issuer_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS issuer_name
    FROM issuer_panel
), starts AS (
    SELECT *, lag(experience_year) OVER history AS year_before,
        first(state) OVER (PARTITION BY issuer_id ORDER BY experience_year DESC) AS final_state
    FROM years
    WINDOW history AS (PARTITION BY issuer_id ORDER BY experience_year)
    QUALIFY year_before IS NULL OR issuer_name IS DISTINCT FROM lag(issuer_name) OVER history
)
SELECT
    row_number() OVER (ORDER BY issuer_id, experience_year) AS payer_key, issuer_id, issuer_name,
    lead(state, 1, final_state) OVER history AS state, experience_year AS valid_from_year,
    lead(year_before, 1, 9999) OVER history AS valid_to_year, lead(issuer_id) OVER history IS NULL AS is_current
FROM starts
WINDOW history AS (PARTITION BY issuer_id ORDER BY experience_year)
