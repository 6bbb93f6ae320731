SELECT *, rank() OVER (ORDER BY round(total_revenue, 2) DESC NULLS LAST) AS revenue_rank
FROM "kpis/location_performance"
