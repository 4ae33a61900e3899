-- uses: issuer_panel, dim_payer
SELECT
    row_number() OVER (ORDER BY is_new, issuer_id, valid_from_year) AS payer_key, * EXCLUDE (payer_key, is_new),
    CASE
        WHEN is_new THEN 'inserted'
        WHEN lead(is_new) OVER (PARTITION BY issuer_id ORDER BY valid_from_year) THEN 'closed'
        ELSE 'kept'
    END AS merge_action
FROM (SELECT *, valid_from_year = (SELECT max(experience_year) FROM issuer_panel) AS is_new FROM dim_payer)
