WITH hires AS (
    SELECT
        *,
        max(ended) OVER (
            PARTITION BY vehicle_id ORDER BY started, ended
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS reach
    FROM timed_facts
    WHERE vehicle_id IS NOT NULL
),
coverage AS (
    SELECT
        vehicle_id,
        sum(greatest(0, date_diff('second', greatest(started, reach), ended))) AS covered
    FROM hires
    GROUP BY vehicle_id
)
SELECT
    vehicle_type,
    count(*) AS fleet_size,
    coalesce(sum(covered), 0) / 3600 AS rented_hours,
    coalesce(sum(covered), 0) / count(*)
        / (SELECT date_diff('second', min(started), max(ended)) FROM hires) AS utilization_rate
FROM vehicles LEFT JOIN coverage USING (vehicle_id)
GROUP BY vehicle_type
