WITH places AS (
    SELECT location_id, state, city
    FROM locations
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY state, city) = 1
)
SELECT
    CASE grouping(state, city, pickup_location)
        WHEN 0 THEN 'location' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'total'
    END AS level,
    state,
    city,
    pickup_location,
    count(rental_id) AS total_transactions,
    sum(amount) AS total_revenue,
    count(DISTINCT user_id) AS unique_users
FROM facts LEFT JOIN places ON location_id = pickup_text
GROUP BY ROLLUP (state, city, pickup_location)
HAVING count(*) > 0
