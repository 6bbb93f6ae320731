SELECT
    pickup_location,
    row_number() OVER (
        PARTITION BY pickup_location ORDER BY round(revenue, 2) DESC, vehicle_id
    )::INT AS position,
    vehicle_id,
    rentals,
    revenue
FROM (
    SELECT pickup_location, vehicle_id, count(*) AS rentals, coalesce(sum(amount), 0) AS revenue
    FROM facts
    WHERE pickup_location IS NOT NULL AND vehicle_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 3
