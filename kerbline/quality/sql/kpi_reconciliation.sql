SELECT
    'location_performance' AS table_name,
    count(rental_id) AS source_transactions,
    (SELECT coalesce(sum(total_transactions), 0)::BIGINT FROM "kpis/location_performance")
        AS published_transactions,
    sum(amount) AS source_revenue,
    (SELECT sum(total_revenue) FROM "kpis/location_performance") AS published_revenue,
    count(*) FILTER (matches IS NULL) AS unmatched_rows,
    count(*) FILTER (matches > 1) AS multiplied_rows
FROM facts
LEFT JOIN (SELECT location_id AS id, count(*) AS matches FROM locations GROUP BY ALL)
    ON id = pickup_text
UNION ALL
SELECT
    'vehicle_type_performance' AS table_name,
    count(rental_id) AS source_transactions,
    (SELECT coalesce(sum(total_rentals), 0)::BIGINT FROM "kpis/vehicle_type_performance")
        AS published_transactions,
    sum(amount) AS source_revenue,
    (SELECT sum(total_revenue) FROM "kpis/vehicle_type_performance") AS published_revenue,
    count(*) FILTER (matches IS NULL) AS unmatched_rows,
    count(*) FILTER (matches > 1) AS multiplied_rows
FROM facts
LEFT JOIN (SELECT vehicle_id AS id, count(*) AS matches FROM vehicles GROUP BY ALL)
    ON id = vehicle_id
UNION ALL
SELECT
    'user_metrics' AS table_name,
    count(rental_id) AS source_transactions,
    (SELECT coalesce(sum(total_transactions), 0)::BIGINT FROM "kpis/user_metrics")
        AS published_transactions,
    sum(amount) AS source_revenue,
    (SELECT sum(total_revenue) FROM "kpis/user_metrics") AS published_revenue,
    count(*) FILTER (matches IS NULL) AS unmatched_rows,
    count(*) FILTER (matches > 1) AS multiplied_rows
FROM facts
LEFT JOIN (SELECT user_id AS id, count(*) AS matches FROM users GROUP BY ALL)
    ON id = user_id
