SELECT
    user_id,
    CASE WHEN count(exact_amount) = count(amount)
        THEN try_cast(sum(exact_amount) AS DECIMAL(18, 2)) END AS total_spent,
    count(*)::INT AS rental_count,
    avg(length_hours)::FLOAT AS avg_rental_duration
FROM facts
GROUP BY user_id
