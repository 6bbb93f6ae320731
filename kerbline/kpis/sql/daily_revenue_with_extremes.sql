SELECT * FROM "kpis/revenue_per_day", "kpis/global_amount_extremes"
