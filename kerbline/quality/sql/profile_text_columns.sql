-- Each table gets one extra row of nulls, so that an empty table's columns are listed too.
WITH cells AS (
    SELECT 'rental_transactions' AS table_name, *
    FROM (
        SELECT COLUMNS('_id|_time')
        FROM (SELECT t.* FROM rental_transactions t FULL JOIN (SELECT 1) ON false)
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'locations' AS table_name, *
    FROM (
        SELECT * EXCLUDE (latitude, longitude)
        FROM (SELECT t.* FROM locations t FULL JOIN (SELECT 1) ON false)
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'vehicles' AS table_name, *
    FROM (
        SELECT * EXCLUDE (active, vehicle_license_number, vehicle_year)
        FROM (SELECT t.* FROM vehicles t FULL JOIN (SELECT 1) ON false)
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'users' AS table_name, *
    FROM (
        SELECT * EXCLUDE (driver_license_expiry, creation_date, is_active)
        FROM (SELECT t.* FROM users t FULL JOIN (SELECT 1) ON false)
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    count(cell) AS value_count,
    count(*) - count(cell) - 1 AS null_count,
    count(DISTINCT cell) AS distinct_count,
    min(cell) AS min_value,
    max(cell) AS max_value
FROM cells
GROUP BY table_name, column_name
