SELECT table_name, partition_value, count(*) AS row_count
FROM (
    SELECT 'rental_transactions' AS table_name, start_day::VARCHAR AS partition_value FROM facts
    UNION ALL
    SELECT 'locations', nullif(state, '') FROM locations
    UNION ALL
    SELECT 'users', year(creation_date)::VARCHAR FROM users
)
GROUP BY table_name, partition_value
