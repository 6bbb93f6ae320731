SELECT vehicle_type, total_rentals
FROM "kpis/vehicle_type_performance"
ORDER BY total_rentals DESC, vehicle_type NULLS LAST
LIMIT 1
