SELECT rental_id, pickup_location, location_id, location_name
FROM facts LEFT JOIN locations ON location_id = pickup_text
