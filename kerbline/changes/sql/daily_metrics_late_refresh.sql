WITH updates AS (
    SELECT *, epoch(received_at) >= epoch(DATE '2024-12-01') AS is_late
    FROM rental_updates
    WHERE rental_id IS NOT NULL
),
early_winners AS (
    SELECT *
    FROM updates
    WHERE NOT is_late
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY received_at DESC, update_id DESC) = 1
),
before_and_after AS (
    SELECT rental_id, rental_start_time, total_amount, false AS is_final
    FROM rental_transactions ANTI JOIN early_winners USING (rental_id)
    UNION ALL
    SELECT rental_id, rental_start_time, total_amount, false
    FROM early_winners
    WHERE lower(change_type) IS DISTINCT FROM 'cancel'
    UNION ALL
    SELECT rental_id, rental_start_time, total_amount, true FROM "changes/rental_upsert"
)
SELECT
    CASE WHEN regexp_full_match(rental_start_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(rental_start_time, '%Y-%m-%d %H:%M:%S')::DATE::VARCHAR END AS rental_date,
    count(rental_id) FILTER (is_final) AS total_transactions,
    sum(total_amount) FILTER (is_final AND isfinite(total_amount)) AS total_revenue,
    max(total_amount) FILTER (is_final AND isfinite(total_amount)) AS max_transaction_amount,
    count(*) FILTER (rental_id IN (SELECT rental_id FROM updates WHERE is_late)) > 0 AS refreshed
FROM before_and_after
GROUP BY rental_date
HAVING bool_or(is_final)
