SELECT r.*, l.*, v.* EXCLUDE (vehicle_id)
FROM rental_transactions r
LEFT JOIN locations l ON l.location_id = r.pickup_location::VARCHAR
LEFT JOIN vehicles v ON v.vehicle_id = r.vehicle_id
