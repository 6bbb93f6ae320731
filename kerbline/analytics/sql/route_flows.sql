WITH routes AS (
    SELECT pickup_location, dropoff_location, count(*) AS rentals, sum(amount) AS revenue
    FROM facts
    WHERE pickup_location IS NOT NULL AND dropoff_location IS NOT NULL
    GROUP BY ALL
)
SELECT r.*, coalesce(back.rentals, 0) AS reverse_rentals, km AS distance_km
FROM routes r
LEFT JOIN routes back
    ON back.pickup_location = r.dropoff_location AND back.dropoff_location = r.pickup_location
LEFT JOIN distances ON here = r.pickup_location::VARCHAR AND there = r.dropoff_location::VARCHAR
