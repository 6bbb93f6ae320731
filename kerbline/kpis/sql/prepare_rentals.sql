SELECT
    rental_id,
    user_id,
    vehicle_id,
    started AS rental_start_time,
    ended AS rental_end_time,
    pickup_text AS pickup_location,
    dropoff_location::VARCHAR AS dropoff_location,
    total_amount,
    length_seconds AS rental_duration_seconds,
    length_hours AS rental_duration_hours,
    start_day::VARCHAR AS rental_date
FROM facts
