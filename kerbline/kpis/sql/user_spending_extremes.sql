SELECT user_id, max(amount) AS max_spending, min(amount) AS min_spending FROM facts GROUP BY user_id
