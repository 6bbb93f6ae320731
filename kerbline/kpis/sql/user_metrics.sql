SELECT user_id, first_name, last_name, email, is_active, totals.* EXCLUDE (user_id)
FROM (
    SELECT
        user_id,
        count(rental_id) AS total_transactions,
        sum(amount) AS total_revenue,
        avg(amount) AS avg_spending,
        max(amount) AS max_spending,
        min(amount) AS min_spending,
        sum(length_hours) AS total_rental_hours,
        avg(length_hours) AS avg_rental_hours
    FROM facts
    GROUP BY user_id
) totals
LEFT JOIN users USING (user_id)
