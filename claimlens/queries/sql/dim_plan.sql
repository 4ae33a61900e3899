-- uses: plan_panel
SELECT
    row_number() OVER (ORDER BY plan_year, line_id) AS plan_key, plan_id, issuer_id,
    coalesce(nullif(plan_type, 'NAN'), 'Unknown') AS plan_type,
    coalesce(nullif(metal_level, 'Nan'), 'Unknown') AS metal_level, product_type, state
FROM (FROM plan_panel QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY plan_year, line_id) = 1)
