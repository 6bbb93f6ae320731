SELECT dropoff_location, count(DISTINCT vehicle_id) AS unique_vehicles
FROM facts
GROUP BY dropoff_location
