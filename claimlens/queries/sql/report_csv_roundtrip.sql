SELECT nullif(COLUMNS(* EXCLUDE (rows_affected)), ''), rows_affected FROM prior_findings
