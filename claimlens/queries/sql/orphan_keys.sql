-- uses: dim_date, fact_claims_summary, fact_denials
SELECT *, CASE WHEN orphan_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (
    SELECT 'fact_claims_summary', 'date_key', 'dim_date', count(*), count(*) - count(d.date_key)
    FROM fact_claims_summary LEFT JOIN dim_date AS d USING (date_key)
    UNION ALL
    SELECT 'fact_claims_summary', 'payer_key', 'dim_payer', count(*), count(*) - count(d.payer_key)
    FROM fact_claims_summary LEFT JOIN dim_payer AS d USING (payer_key)
    UNION ALL
    SELECT 'fact_claims_summary', 'geo_key', 'dim_geography', count(*), count(*) - count(d.geo_key)
    FROM fact_claims_summary LEFT JOIN dim_geography AS d USING (geo_key)
    UNION ALL
    SELECT 'fact_denials', 'date_key', 'dim_date', count(*), count(*) - count(d.date_key)
    FROM fact_denials LEFT JOIN dim_date AS d USING (date_key)
    UNION ALL
    SELECT 'fact_denials', 'plan_key', 'dim_plan', count(*), count(*) - count(d.plan_key)
    FROM fact_denials LEFT JOIN dim_plan AS d USING (plan_key)
    UNION ALL
    SELECT 'fact_denials', 'reason_key', 'dim_denial_reason', count(*), count(*) - count(d.reason_key)
    FROM fact_denials LEFT JOIN dim_denial_reason AS d USING (reason_key)
    UNION ALL
    SELECT 'fact_denials', 'geo_key', 'dim_geography', count(*), count(*) - count(d.geo_key)
    FROM fact_denials LEFT JOIN dim_geography AS d USING (geo_key)
) AS relationships (fact_table, foreign_key, dimension_table, fact_rows, orphan_rows)
