-- uses: dim_date, fact_claims_summary, fact_denials
SELECT 'fact_claims_summary' AS table_name, count(*) AS row_count, NULL::BIGINT AS max_key,
    coalesce(sum(claims_denied), 0) AS denials, count(*) - count(geo_key) AS orphan_rows
FROM fact_claims_summary
UNION ALL SELECT 'fact_denials', count(*), NULL, coalesce(sum(denials), 0), count(*) - count(geo_key) FROM fact_denials
UNION ALL SELECT 'dim_date', count(*), max(date_key), NULL, NULL FROM dim_date
UNION ALL SELECT 'dim_payer', count(*), max(payer_key), NULL, NULL FROM dim_payer
UNION ALL SELECT 'dim_geography', count(*), max(geo_key), NULL, NULL FROM dim_geography
UNION ALL SELECT 'dim_plan', count(*), max(plan_key), NULL, NULL FROM dim_plan
UNION ALL SELECT 'dim_denial_reason', count(*), max(reason_key), NULL, NULL FROM dim_denial_reason
