-- uses: line_denials, dim_plan, dim_denial_reason, dim_geography
SELECT experience_year AS date_key, plan_key, reason_key, geo_key, denials, reason_reconciles
FROM line_denials
LEFT JOIN dim_geography USING (state)
JOIN dim_plan USING (plan_id)
JOIN dim_denial_reason ON denial_reason_code = denial_reason
