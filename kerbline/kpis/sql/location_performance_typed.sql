WITH hires AS (
    SELECT
        *,
        max(ended) OVER (
            PARTITION BY pickup_location, vehicle_id ORDER BY started, ended
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS reach
    FROM timed_facts
    WHERE vehicle_id IS NOT NULL
),
utilization AS (
    SELECT
        pickup_location,
        sum(greatest(0, date_diff('second', greatest(started, reach), ended)))
            / count(DISTINCT vehicle_id)
            / (SELECT date_diff('second', min(started), max(ended)) FROM hires) AS rate
    FROM hires
    GROUP BY pickup_location
),
money AS (
    SELECT
        pickup_location AS location_id,
        count(*) AS rentals,
        count(amount) AS amounts,
        CASE WHEN count(exact_amount) = count(amount) THEN sum(exact_amount) END AS total
    FROM facts
    GROUP BY pickup_location
)
SELECT
    location_id,
    try_cast(total AS DECIMAL(18, 2)) AS total_revenue,
    rentals::INT AS transaction_count,
    try_cast(
        try_cast(
            sign(total) * ((abs(200 * total)::HUGEINT + amounts) // (2 * amounts)) AS DECIMAL(12, 0)
        ) * 0.01 AS DECIMAL(10, 2)
    ) AS avg_transaction_amount,
    rate::FLOAT AS utilization_rate
FROM money LEFT JOIN utilization ON location_id IS NOT DISTINCT FROM pickup_location
