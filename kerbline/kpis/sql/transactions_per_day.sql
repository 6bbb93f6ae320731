SELECT rental_date, total_transactions FROM "kpis/daily_metrics"
