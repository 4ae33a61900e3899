-- uses: issuer_panel
SELECT stage, stage_order, coalesce(total, 0) AS volume, coalesce(total, 0) / nullif(totals[1], 0) AS share_of_initial
FROM (
    SELECT
        unnest(['Claims received', 'Claims denied', 'Resubmitted', 'Appealed', 'Overturned']) AS stage,
        unnest([1, 2, 3, 4, 5]) AS stage_order, unnest(totals) AS total, totals
    FROM (
        SELECT [
            sum(issuer_claims_received_total), sum(issuer_claims_denied_total), sum(issuer_claims_resubmitted_total),
            sum(issuer_internal_appeals_filed), sum(issuer_internal_appeals_overturned)
        ] AS totals
        FROM issuer_panel
    )
)
