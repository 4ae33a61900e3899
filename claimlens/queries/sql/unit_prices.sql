-- uses: usable_payments
SELECT setting, count(*) AS source_rows, sum(volume) AS observed_units, sum(amount) AS total_amount,
    total_amount / nullif(observed_units, 0) AS unit_value
FROM usable_payments
GROUP BY setting
