SELECT rental_date, total_transactions, total_revenue FROM "kpis/daily_metrics"
