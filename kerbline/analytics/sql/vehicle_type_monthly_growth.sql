WITH monthly AS (
    SELECT
        vehicle_type,
        strftime(started, '%Y-%m') AS rental_month,
        year(started) * 12 + month(started) AS month_no,
        count(*) AS rentals,
        coalesce(sum(amount), 0) AS revenue
    FROM facts LEFT JOIN vehicle_types USING (vehicle_id)
    WHERE started IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT
        *,
        (SELECT sum(revenue) FROM monthly o WHERE o.month_no = m.month_no) AS all_types,
        (
            SELECT revenue FROM monthly o
            WHERE o.month_no = m.month_no - 1 AND o.vehicle_type IS NOT DISTINCT FROM m.vehicle_type
        ) AS month_before,
        (
            SELECT revenue FROM monthly o
            WHERE o.month_no = m.month_no - 12
                AND o.vehicle_type IS NOT DISTINCT FROM m.vehicle_type
        ) AS year_before
    FROM monthly m
)
SELECT
    vehicle_type,
    rental_month,
    rentals,
    revenue,
    CASE WHEN round(all_types, 2) > 0 THEN revenue / all_types END AS revenue_share,
    CASE WHEN round(month_before, 2) > 0 THEN revenue / month_before END AS month_ratio,
    CASE WHEN round(year_before, 2) > 0 THEN revenue / year_before END AS year_ratio
FROM compared
