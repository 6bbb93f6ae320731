SELECT
    strftime(started, '%Y-%m') AS rental_month,
    CASE WHEN active IS NULL THEN 'unknown' WHEN active = 0 THEN 'inactive' ELSE 'active' END
        AS status,
    count(*) AS rentals,
    count(DISTINCT f.vehicle_id) AS vehicles,
    sum(amount) AS revenue
FROM (SELECT * FROM facts WHERE started IS NOT NULL) f
ASOF LEFT JOIN vehicle_states s ON f.vehicle_id = s.vehicle_id AND f.started >= s.updated
GROUP BY ALL
