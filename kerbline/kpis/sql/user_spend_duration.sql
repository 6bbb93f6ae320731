SELECT user_id, sum(amount) AS total_amount_spent, avg(length_seconds) AS avg_rental_duration
FROM facts
GROUP BY user_id
