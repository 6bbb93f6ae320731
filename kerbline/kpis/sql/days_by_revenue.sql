SELECT * FROM "kpis/revenue_per_day" ORDER BY round(total_revenue, 2) DESC NULLS LAST, rental_date
