SELECT * FROM "kpis/dated_volume_and_revenue", "kpis/global_amount_extremes"
