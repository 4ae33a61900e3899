-- uses: usable_payments
SELECT *, total_amount / nullif(observed_units, 0) AS unit_value,
    total_amount / nullif(sum(total_amount) OVER (PARTITION BY setting), 0) AS amount_share
FROM (
    SELECT setting, coalesce(service, 'Unknown') AS service, count(*) AS source_rows,
        count(DISTINCT biller_id) AS billers, sum(volume) AS observed_units, sum(amount) AS total_amount
    FROM usable_payments
    GROUP BY ALL
)
