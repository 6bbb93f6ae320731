SELECT rental_id, user_id, vehicle_id, rental_start_time, rental_end_time,
    pickup_location, dropoff_location, total_amount
FROM facts
WHERE start_day BETWEEN '2023-11-15' AND '2024-02-29'
