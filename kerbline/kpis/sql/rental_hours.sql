SELECT rental_id, rental_duration_hours FROM "kpis/prepare_rentals"
