SELECT
    table_name,
    count(published.table_name) AS row_count,
    sum(volume)::BIGINT AS total_transactions,
    sum(revenue) AS total_revenue
FROM (VALUES
    ('location_performance'),
    ('top_locations'),
    ('vehicle_type_performance'),
    ('top_vehicles'),
    ('user_metrics'),
    ('top_users'),
    ('daily_metrics'),
    ('avg_transaction_value')
) names(table_name)
LEFT JOIN (
    SELECT 'location_performance', total_transactions, total_revenue
    FROM "kpis/location_performance"
    UNION ALL
    SELECT 'top_locations', total_transactions, total_revenue
    FROM "kpis/top_locations"
    UNION ALL
    SELECT 'vehicle_type_performance', total_rentals, total_revenue
    FROM "kpis/vehicle_type_performance"
    UNION ALL
    SELECT 'top_vehicles', total_rentals, total_revenue
    FROM "kpis/top_vehicles"
    UNION ALL
    SELECT 'user_metrics', total_transactions, total_revenue
    FROM "kpis/user_metrics"
    UNION ALL
    SELECT 'top_users', total_transactions, total_revenue
    FROM "kpis/top_users"
    UNION ALL
    SELECT 'daily_metrics', total_transactions, total_revenue
    FROM "kpis/daily_metrics"
    UNION ALL
    SELECT 'avg_transaction_value', total_transactions, total_revenue
    FROM "kpis/avg_transaction_value"
) published(table_name, volume, revenue) USING (table_name)
GROUP BY table_name
