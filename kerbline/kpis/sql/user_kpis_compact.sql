SELECT
    user_id,
    sum(amount) AS total_spent,
    count(*) AS total_rentals,
    avg(length_hours) AS avg_rental_duration
FROM facts
GROUP BY user_id
