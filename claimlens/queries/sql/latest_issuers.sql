-- uses: issuer_panel
SELECT * FROM issuer_panel WHERE plan_year = (SELECT max(plan_year) FROM issuer_panel)
