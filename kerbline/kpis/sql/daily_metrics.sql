SELECT
    start_day::VARCHAR AS rental_date,
    count(rental_id) AS total_transactions,
    sum(amount) AS total_revenue,
    avg(amount) AS avg_transaction_amount,
    max(amount) AS max_transaction_amount,
    min(amount) AS min_transaction_amount,
    sum(length_hours) AS total_rental_hours
FROM facts
GROUP BY start_day
