WITH counts AS (
    SELECT
        'rental_transactions' AS table_name,
        count(*) AS total_rows,
        count(*) - count(rental_id) AS null_key,
        count(rental_id) - count(DISTINCT rental_id) AS duplicate_key,
        count(*) - count(started) AS bad_start,
        count(*) - count(ended) AS bad_end,
        count(*) FILTER (ended < started) AS negative_duration,
        count(*) - count(total_amount) AS null_amount,
        count(*) FILTER (total_amount < 0 OR NOT isfinite(total_amount)) AS bad_amount,
        count(*) - count(pickup_location) AS null_pickup,
        count(user_id)
            - count(*) FILTER (user_id IN (SELECT user_id FROM users)) AS unknown_user,
        count(vehicle_id)
            - count(*) FILTER (vehicle_id IN (SELECT vehicle_id FROM vehicles)) AS unknown_vehicle,
        count(pickup_location)
            - count(*) FILTER (pickup_text IN (SELECT location_id FROM locations))
            AS unknown_pickup,
        count(dropoff_location)
            - count(*) FILTER (dropoff_location::VARCHAR IN (SELECT location_id FROM locations))
            AS unknown_dropoff
    FROM facts
    UNION ALL BY NAME
    SELECT
        'locations' AS table_name,
        count(*) AS total_rows,
        count(*) - count(location_id) AS null_key,
        count(location_id) - count(DISTINCT location_id) AS duplicate_key
    FROM locations
    UNION ALL BY NAME
    SELECT
        'vehicles' AS table_name,
        count(*) AS total_rows,
        count(*) - count(vehicle_id) AS null_key,
        count(vehicle_id) - count(DISTINCT vehicle_id) AS duplicate_key
    FROM vehicles
    UNION ALL BY NAME
    SELECT
        'users' AS table_name,
        count(*) AS total_rows,
        count(*) - count(user_id) AS null_key,
        count(user_id) - count(DISTINCT user_id) AS duplicate_key
    FROM users
)
SELECT table_name, rule, violations, total_rows
FROM counts UNPIVOT (violations FOR rule IN (COLUMNS(* EXCLUDE (table_name, total_rows))))
