SELECT rental_id, rental_duration_seconds FROM "kpis/prepare_rentals"
