SELECT 'location_performance' AS table_name, pickup_location AS group_key,
    total_transactions AS transactions, total_revenue AS revenue
FROM "kpis/location_performance"
UNION
SELECT 'vehicle_type_performance', vehicle_type, total_rentals, total_revenue
FROM "kpis/vehicle_type_performance"
UNION
SELECT 'daily_metrics', rental_date, total_transactions, total_revenue FROM "kpis/daily_metrics"
UNION
SELECT 'user_metrics', user_id, total_transactions, total_revenue FROM "kpis/user_metrics"
