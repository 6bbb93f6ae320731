WITH trips AS (
    SELECT DISTINCT vehicle_id, started, ended, pickup_location, dropoff_location
    FROM timed_facts
    WHERE vehicle_id IS NOT NULL
),
followed AS (
    SELECT
        *,
        date_diff('second', max(ended) OVER earlier, started) / 3600 AS gap,
        lag(dropoff_location) OVER earlier AS left_at
    FROM trips
    WINDOW earlier AS (
        PARTITION BY vehicle_id ORDER BY started, ended, pickup_location, dropoff_location
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    vehicle_id,
    count(*) AS trips,
    avg(CASE WHEN gap < 0 THEN 0 ELSE gap END) AS avg_idle_hours,
    max(CASE WHEN gap < 0 THEN 0 ELSE gap END) AS max_idle_hours,
    count(*) FILTER (pickup_location <> left_at) AS relocations
FROM followed
GROUP BY vehicle_id
