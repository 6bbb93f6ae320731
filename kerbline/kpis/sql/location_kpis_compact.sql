SELECT
    pickup_text AS pickup_location,
    sum(amount) AS total_revenue,
    count(*) AS total_transactions,
    avg(amount) AS avg_transaction_amount
FROM facts
GROUP BY pickup_text
