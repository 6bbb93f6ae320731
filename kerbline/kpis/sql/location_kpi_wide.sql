WITH totals AS (
    SELECT
        pickup_text AS pickup_location,
        location_name,
        sum(amount) AS total_revenue,
        count(rental_id) AS total_transactions,
        avg(amount) AS avg_transaction,
        max(amount) AS max_transaction,
        min(amount) AS min_transaction,
        count(DISTINCT vehicle_id) AS unique_vehicles,
        sum(amount) AS total_revenue_by_location,
        sum(length_hours) AS total_rental_duration_by_location
    FROM facts
    LEFT JOIN (SELECT DISTINCT location_id, location_name FROM locations)
        ON location_id = pickup_text
    GROUP BY pickup_text, location_name
)
SELECT *
FROM (SELECT pickup_location, location_name, total_revenue FROM totals)
LEFT JOIN (SELECT * EXCLUDE (total_revenue) FROM totals) USING (pickup_location, location_name)
