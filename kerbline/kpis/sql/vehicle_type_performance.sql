SELECT
    vehicle_type,
    avg(length_hours) AS avg_rental_duration,
    max(length_hours) AS max_rental_duration,
    min(length_hours) AS min_rental_duration,
    sum(amount) AS total_revenue,
    count(rental_id) AS total_rentals,
    avg(amount) AS avg_revenue_per_rental
FROM facts LEFT JOIN vehicles USING (vehicle_id)
GROUP BY vehicle_type
