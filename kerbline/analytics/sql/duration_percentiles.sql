SELECT
    vehicle_type,
    count(*) AS rentals,
    min(length_hours) FILTER (100 * place >= 50 * peers) AS p50_hours,
    min(length_hours) FILTER (100 * place >= 90 * peers) AS p90_hours,
    min(length_hours) FILTER (100 * place >= 99 * peers) AS p99_hours
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY vehicle_type ORDER BY length_hours) AS place,
        count(*) OVER (PARTITION BY vehicle_type) AS peers
    FROM timed_facts LEFT JOIN vehicle_types USING (vehicle_id)
)
GROUP BY vehicle_type
