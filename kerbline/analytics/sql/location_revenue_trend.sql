WITH daily AS (
    SELECT
        pickup_location,
        start_day AS rental_date,
        count(*) AS rentals,
        coalesce(sum(amount), 0) AS revenue
    FROM facts
    WHERE pickup_location IS NOT NULL AND started IS NOT NULL
    GROUP BY ALL
)
SELECT
    today.*,
    sum(past.revenue) FILTER (today.rental_date - past.rental_date < 7) AS revenue_7d,
    sum(past.revenue) FILTER (today.rental_date - past.rental_date < 28) AS revenue_28d,
    sum(past.revenue) FILTER (year(today.rental_date) = year(past.rental_date)) AS revenue_ytd
FROM daily today
JOIN daily past
    ON past.pickup_location = today.pickup_location AND past.rental_date <= today.rental_date
GROUP BY ALL
