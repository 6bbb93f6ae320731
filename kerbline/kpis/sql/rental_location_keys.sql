SELECT rental_id, pickup_location, dropoff_location FROM "kpis/prepare_rentals"
