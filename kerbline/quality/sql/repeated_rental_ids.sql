SELECT
    rental_id,
    count(*) AS copies,
    count(DISTINCT row(
        user_id, vehicle_id, rental_start_time, rental_end_time,
        pickup_location, dropoff_location, total_amount
    )) AS versions,
    coalesce(sum(amount) FILTER (place > 1), 0) AS excess_revenue
FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY amount DESC NULLS LAST) AS place
    FROM facts
    WHERE rental_id IS NOT NULL
)
GROUP BY rental_id
HAVING count(*) > 1
