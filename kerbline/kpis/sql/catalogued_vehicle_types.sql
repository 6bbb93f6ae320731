SELECT * FROM "kpis/vehicle_type_performance"
