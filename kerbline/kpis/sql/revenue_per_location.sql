SELECT pickup_location, location_name, total_revenue FROM "kpis/location_performance"
