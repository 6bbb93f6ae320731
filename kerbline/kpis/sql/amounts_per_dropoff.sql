SELECT
    dropoff_location,
    sum(amount) AS total_revenue,
    avg(amount) AS avg_amount,
    max(amount) AS max_amount,
    min(amount) AS min_amount
FROM facts
GROUP BY dropoff_location
