SELECT dropoff_location, count(rental_id) AS total_transactions, count(*) AS row_count
FROM facts
GROUP BY dropoff_location
