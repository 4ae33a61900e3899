SELECT * REPLACE (nullif(upper(regexp_replace(state, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), '') AS state)
FROM (
    SELECT 'inpatient' AS setting, provider_id AS biller_id, drg_cd AS service, state, tot_dschrgs AS volume,
        tot_dschrgs * avg_tot_pymt_amt AS amount
    FROM inpatient_payments WHERE isfinite(tot_dschrgs) AND isfinite(avg_tot_pymt_amt)
    UNION ALL
    SELECT 'outpatient_procedural', provider_id, apc_cd, state, capc_srvcs, capc_srvcs * avg_mdcr_alowd_amt
    FROM outpatient_payments WHERE isfinite(capc_srvcs) AND isfinite(avg_mdcr_alowd_amt) AND apc_cd IS NOT NULL
    UNION ALL
    SELECT 'professional', clinician_id, specialty, state, tot_srvcs, tot_mdcr_alowd_amt
    FROM physician_payments WHERE isfinite(tot_srvcs) AND isfinite(tot_mdcr_alowd_amt)
)
