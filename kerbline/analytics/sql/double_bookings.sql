SELECT
    a.vehicle_id,
    a.rental_id AS first_rental_id,
    b.rental_id AS second_rental_id,
    max(date_diff('second', greatest(a.started, b.started), least(a.ended, b.ended)))
        AS overlap_seconds
FROM timed_facts a
JOIN timed_facts b
    ON a.vehicle_id = b.vehicle_id AND a.rental_id < b.rental_id
    AND a.started < b.ended AND b.started < a.ended
GROUP BY ALL
