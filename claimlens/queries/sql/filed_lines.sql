SELECT * FROM plan_filings WHERE issuer_id IS NOT NULL AND plan_id <> ''
