WITH switches AS (
    SELECT *
    FROM vehicle_states
    QUALIFY active IS DISTINCT FROM lag(active) OVER (PARTITION BY vehicle_id ORDER BY updated)
)
SELECT
    vehicle_id,
    updated AS valid_from,
    lead(updated) OVER (PARTITION BY vehicle_id ORDER BY updated) AS valid_to,
    active,
    valid_to IS NULL AS is_current
FROM switches
