SELECT
    pickup_location,
    dropoff_location,
    count(rental_id) AS total_transactions,
    sum(amount) AS total_revenue
FROM facts
GROUP BY pickup_location, dropoff_location
