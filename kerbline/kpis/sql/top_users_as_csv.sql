-- CSV does not tell empty text from null.
SELECT nullif(COLUMNS(* EXCLUDE (total_revenue)), ''), total_revenue FROM "kpis/sql_top_users"
