-- uses: usable_payments
WITH priced AS (FROM usable_payments WHERE setting = 'outpatient_procedural')
SELECT
    (SELECT count(*) FROM outpatient_payments) AS source_rows,
    count(*) AS priced_rows,
    (SELECT count(DISTINCT apc_cd) FROM outpatient_payments) AS apc_groups,
    count(DISTINCT service) AS priced_apc_groups,
    (
        SELECT coalesce(string_agg(DISTINCT apc_cd, ',' ORDER BY apc_cd), '')
        FROM outpatient_payments ANTI JOIN priced ON apc_cd = service
    ) AS unpriced_codes,
    sum(amount) / nullif(sum(volume), 0) AS mean_price
FROM priced
