SELECT vehicle_type, brand, count(rental_id) AS total_rentals, sum(amount) AS total_revenue
FROM facts LEFT JOIN vehicles USING (vehicle_id)
GROUP BY vehicle_type, brand
