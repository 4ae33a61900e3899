-- uses: filed_cells
SELECT
    plan_year, field, count(*) AS plan_lines,
    count(*) FILTER (cell IS NULL) AS absent,
    count(*) FILTER (flag = 'not_available') AS not_available,
    count(*) FILTER (flag = 'suppressed_small_cell') AS suppressed_small_cell,
    count(*) FILTER (flag = 'not_required') AS not_required,
    count(*) FILTER (flag = 'not_applicable') AS not_applicable,
    count(*) FILTER (flag = 'blank') AS blank,
    count(*) FILTER (number < 0) AS negative,
    count(amount) AS counted,
    count(*) FILTER (cell IS NOT NULL AND flag IS NULL AND number IS NULL) AS unparseable
FROM filed_cells
GROUP BY plan_year, field
