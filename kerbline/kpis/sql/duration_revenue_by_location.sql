SELECT pickup_location, location_name, total_revenue_by_location, total_rental_duration_by_location
FROM (
    SELECT
        pickup_text AS pickup_location,
        sum(amount) AS total_revenue_by_location,
        sum(length_hours) AS total_rental_duration_by_location
    FROM facts
    GROUP BY pickup_text
)
LEFT JOIN locations ON location_id = pickup_location
