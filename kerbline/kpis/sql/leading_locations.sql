SELECT *
FROM "kpis/location_performance"
ORDER BY round(total_revenue, 2) DESC NULLS LAST, pickup_location, location_name, city, state
LIMIT 5
