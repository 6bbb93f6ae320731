SELECT * FROM "kpis/daily_transactions_revenue" WHERE rental_date IS NOT NULL
