SELECT
    rental_id,
    vehicle_id,
    vehicle_type,
    ceil(length_seconds / 86400)::INT AS rental_days,
    total_amount,
    quantile_disc(amount, 0.5) OVER (PARTITION BY vehicle_type, rental_days) AS median_amount
FROM timed_facts LEFT JOIN vehicle_types USING (vehicle_id)
WHERE amount > 0
QUALIFY amount > 4 * median_amount OR amount < median_amount / 4
