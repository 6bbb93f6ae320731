SELECT * FROM "plans/_control_totals of plans/_period_rentals"
