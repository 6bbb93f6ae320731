-- Each table gets one extra row of nulls, so that an empty table's columns are listed too.
WITH cells AS (
    SELECT 'rental_transactions' AS table_name, *
    FROM (
        SELECT COLUMNS('_location|amount')::DOUBLE
        FROM (SELECT t.* FROM rental_transactions t FULL JOIN (SELECT 1) ON false)
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'locations' AS table_name, *
    FROM (
        SELECT COLUMNS('itude')::DOUBLE
        FROM (SELECT t.* FROM locations t FULL JOIN (SELECT 1) ON false)
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'vehicles' AS table_name, *
    FROM (
        SELECT COLUMNS('active|vehicle_license_number|year')::DOUBLE
        FROM (SELECT t.* FROM vehicles t FULL JOIN (SELECT 1) ON false)
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'users' AS table_name, *
    FROM (
        SELECT COLUMNS('is_active')::DOUBLE
        FROM (SELECT t.* FROM users t FULL JOIN (SELECT 1) ON false)
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    count(number) AS value_count,
    avg(number) AS mean,
    stddev_samp(number) AS stddev,
    min(number) AS min_value,
    max(number) AS max_value
FROM (SELECT *, CASE WHEN isfinite(cell) THEN cell END AS number FROM cells)
GROUP BY table_name, column_name
