SELECT DISTINCT rental_id, user_id, vehicle_id, rental_start_time, rental_end_time,
    pickup_location, dropoff_location, total_amount
FROM facts
WHERE rental_id IS NOT NULL AND ended >= started AND amount >= 0
    AND user_id IN (SELECT user_id FROM users)
    AND vehicle_id IN (SELECT vehicle_id FROM vehicles)
    AND pickup_text IN (SELECT location_id FROM locations)
