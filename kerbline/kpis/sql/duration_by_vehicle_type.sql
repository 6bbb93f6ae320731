SELECT
    vehicle_type,
    count(*) AS total_rentals_by_vehicle,
    avg(length_hours) AS avg_rental_duration_by_vehicle,
    sum(length_hours) AS total_rental_duration_by_vehicle
FROM facts LEFT JOIN vehicles USING (vehicle_id)
GROUP BY vehicle_type
