SELECT rental_date, total_revenue FROM "kpis/daily_metrics"
