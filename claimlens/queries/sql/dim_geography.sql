-- uses: plan_panel
SELECT row_number() OVER (ORDER BY state) AS geo_key, state FROM plan_panel WHERE state IS NOT NULL GROUP BY state
