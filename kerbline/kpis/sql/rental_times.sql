SELECT rental_id, rental_start_time, rental_end_time FROM "kpis/prepare_rentals"
