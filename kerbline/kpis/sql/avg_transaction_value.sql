SELECT
    avg(amount) AS avg_transaction_value,
    min(amount) AS min_transaction_value,
    max(amount) AS max_transaction_value,
    count(rental_id) AS total_transactions,
    sum(amount) AS total_revenue
FROM facts
