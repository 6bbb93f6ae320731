SELECT user_id, first_name, last_name, email, total_revenue
FROM "kpis/user_metrics"
ORDER BY round(total_revenue, 2) DESC NULLS LAST, user_id, first_name, last_name, email
LIMIT 10
