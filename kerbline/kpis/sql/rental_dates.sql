SELECT rental_id, rental_date FROM "kpis/prepare_rentals"
