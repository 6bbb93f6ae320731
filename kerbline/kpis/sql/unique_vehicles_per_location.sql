SELECT pickup_location, location_name, unique_vehicles FROM "kpis/location_performance"
