WITH renters AS (
    SELECT user_id, max(driver_license_expiry) AS driver_expiry FROM users GROUP BY user_id
),
fleet AS (
    SELECT vehicle_id, max(try_strptime(expiration_date, '%Y-%m-%d'))::DATE AS vehicle_expiry
    FROM vehicles
    WHERE regexp_full_match(expiration_date, '\d{4}-\d\d-\d\d')
    GROUP BY vehicle_id
)
SELECT
    rental_id,
    user_id,
    vehicle_id,
    start_day AS rental_date,
    driver_expiry,
    vehicle_expiry,
    coalesce(start_day > driver_expiry, false) AS driver_expired,
    coalesce(start_day > vehicle_expiry, false) AS vehicle_expired
FROM facts LEFT JOIN renters USING (user_id) LEFT JOIN fleet USING (vehicle_id)
WHERE driver_expired OR vehicle_expired
