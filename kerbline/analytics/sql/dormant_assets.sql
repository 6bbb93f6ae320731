WITH assets AS (
    SELECT 'vehicle' AS kind, vehicle_id AS asset_id, max(start_day) AS last_rental_date
    FROM (SELECT DISTINCT vehicle_id FROM vehicles) LEFT JOIN facts USING (vehicle_id)
    GROUP BY ALL
    UNION ALL
    SELECT 'user', user_id, max(start_day)
    FROM (SELECT DISTINCT user_id FROM users) LEFT JOIN facts USING (user_id)
    GROUP BY ALL
    UNION ALL
    SELECT 'location', location_id, max(start_day)
    FROM locations LEFT JOIN facts ON location_id = pickup_text
    GROUP BY ALL
)
SELECT *, ((SELECT max(start_day) FROM facts) - last_rental_date)::INT AS idle_days
FROM assets
WHERE asset_id IS NOT NULL
    AND coalesce((SELECT max(start_day) FROM facts) - last_rental_date >= 90, true)
