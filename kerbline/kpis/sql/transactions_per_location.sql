SELECT pickup_location, location_name, total_transactions FROM "kpis/location_performance"
