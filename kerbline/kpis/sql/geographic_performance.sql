SELECT
    state,
    city,
    sum(amount) AS total_revenue,
    count(rental_id) AS total_transactions,
    avg(amount) AS avg_transaction_amount,
    count(DISTINCT pickup_location) AS location_count
FROM facts LEFT JOIN locations ON location_id = pickup_text
GROUP BY state, city
