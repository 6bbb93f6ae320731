SELECT pickup_location, location_name, city, state, totals.* EXCLUDE (pickup_location)
FROM (
    SELECT
        pickup_text AS pickup_location,
        sum(amount) AS total_revenue,
        count(rental_id) AS total_transactions,
        avg(amount) AS avg_transaction_amount,
        max(amount) AS max_transaction_amount,
        min(amount) AS min_transaction_amount,
        count(DISTINCT vehicle_id) AS unique_vehicles
    FROM facts
    GROUP BY pickup_text
) totals
LEFT JOIN locations ON location_id = pickup_location
