-- uses: fact_denials
SELECT
    date_key AS experience_year, metal_level, denial_reason_code, rcm_stage, sum(denials) AS denials,
    sum(denials) / sum(sum(denials)) OVER (PARTITION BY date_key, metal_level) AS reason_share,
    sum(denials) FILTER (reason_reconciles) AS denials_reconciling
FROM fact_denials JOIN dim_plan USING (plan_key) JOIN dim_denial_reason USING (reason_key)
GROUP BY date_key, metal_level, denial_reason_code, rcm_stage
QUALIFY denial_reason_code <> 'den_other'
