WITH winners AS (
    SELECT *
    FROM rental_updates
    WHERE rental_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY received_at DESC, update_id DESC) = 1
)
SELECT * FROM rental_transactions ANTI JOIN winners USING (rental_id)
UNION ALL
SELECT * EXCLUDE (update_id, received_at, change_type)
FROM winners
WHERE lower(change_type) IS DISTINCT FROM 'cancel'
