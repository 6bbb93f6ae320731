WITH rental_days AS (
    SELECT *, unnest(range(start_day::TIMESTAMP, ended, INTERVAL 1 DAY)) AS midnight
    FROM timed_facts
),
shares AS (
    SELECT
        *,
        date_diff('second', greatest(started, midnight), least(ended, midnight + INTERVAL 1 DAY))
            AS covered
    FROM rental_days
)
SELECT
    midnight::DATE AS calendar_date,
    count(*) AS open_rentals,
    sum(covered) / 3600 AS rented_hours,
    coalesce(sum(amount * (covered / length_seconds)), 0) AS earned_revenue
FROM shares
GROUP BY midnight
