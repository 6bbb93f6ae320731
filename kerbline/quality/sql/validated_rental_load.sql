SELECT outcome, count(*) AS row_count, sum(amount) AS total_amount
FROM (
    SELECT
        amount,
        CASE
            WHEN rental_id IS NULL THEN 'null_rental_id'
            WHEN started IS NULL OR ended IS NULL THEN 'bad_time'
            WHEN ended < started THEN 'negative_duration'
            WHEN amount IS NULL OR amount < 0 THEN 'bad_amount'
            WHEN (user_id IN (SELECT user_id FROM users)) IS NOT TRUE THEN 'unknown_user'
            WHEN (vehicle_id IN (SELECT vehicle_id FROM vehicles)) IS NOT TRUE
                THEN 'unknown_vehicle'
            WHEN (pickup_text IN (SELECT location_id FROM locations)) IS NOT TRUE
                THEN 'unknown_pickup'
            WHEN row_number() OVER (
                PARTITION BY rental_id, user_id, vehicle_id, started, ended,
                    pickup_location, dropoff_location, total_amount
            ) > 1 THEN 'repeated_row'
            ELSE 'accepted'
        END AS outcome
    FROM facts
)
GROUP BY outcome
