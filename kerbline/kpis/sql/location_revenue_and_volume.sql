SELECT pickup_location, location_name, total_revenue, total_transactions
FROM "kpis/location_kpi_wide"
