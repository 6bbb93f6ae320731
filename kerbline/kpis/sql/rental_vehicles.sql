SELECT rental_id, vehicle_id, brand, vehicle_type
FROM rental_transactions LEFT JOIN vehicles USING (vehicle_id)
