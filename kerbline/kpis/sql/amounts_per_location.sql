SELECT
    pickup_location,
    location_name,
    avg_transaction_amount AS avg_transaction,
    max_transaction_amount AS max_transaction,
    min_transaction_amount AS min_transaction
FROM "kpis/location_performance"
