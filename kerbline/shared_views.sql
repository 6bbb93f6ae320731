-- Views that the SQL statements of the queries share.
WITH parsed_rentals AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(rental_start_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(rental_start_time, '%Y-%m-%d %H:%M:%S') END AS started,
        CASE WHEN regexp_full_match(rental_end_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(rental_end_time, '%Y-%m-%d %H:%M:%S') END AS ended,
        CASE WHEN isfinite(total_amount) THEN total_amount END AS amount
    FROM rental_transactions
),
facts AS (
    SELECT
        *,
        date_diff('second', started, ended) AS length_seconds,
        date_diff('second', started, ended) / 3600 AS length_hours,
        started::DATE AS start_day,
        pickup_location::VARCHAR AS pickup_text,
        try_cast(amount::VARCHAR AS DECIMAL(30, 2)) AS exact_amount
    FROM parsed_rentals
),
timed_facts AS (
    SELECT * FROM facts WHERE ended > started
),
vehicle_types AS (
    SELECT vehicle_id, min(vehicle_type) AS vehicle_type FROM vehicles GROUP BY vehicle_id
),
positions AS (
    SELECT location_id, radians(latitude::DOUBLE) AS lat, radians(longitude::DOUBLE) AS lon
    FROM locations
    WHERE location_id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY latitude, longitude) = 1
),
distances AS (
    SELECT
        a.location_id AS here,
        b.location_id AS there,
        2 * 6371 * asin(sqrt(least(1,
            sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2
        ))) AS km
    FROM positions a, positions b
),
desk_events AS (
    SELECT * FROM (
        SELECT pickup_location AS location_id, started AS moment, true AS is_pickup FROM facts
        UNION ALL
        SELECT dropoff_location, ended, false FROM facts
    )
    WHERE location_id IS NOT NULL AND moment IS NOT NULL
),
vehicle_records AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(last_update_timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(last_update_timestamp, '%Y-%m-%d %H:%M:%S') END AS updated
    FROM (
        SELECT *, true AS in_inventory FROM vehicles
        UNION ALL
        SELECT *, false FROM vehicle_updates
    )
),
vehicle_states AS (
    SELECT vehicle_id, updated, max(active) AS active
    FROM vehicle_records
    WHERE vehicle_id IS NOT NULL AND active IS NOT NULL AND updated IS NOT NULL
    GROUP BY ALL
),
delivered_lines AS (
    SELECT
        *,
        regexp_extract(file_path, '[^/]*$') AS file_name,
        line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
        trim(line_text, ' ') = '' AS is_blank,
        [
            regexp_replace(field, '^"(.*)"$', '\1')
            FOR field IN regexp_extract_all(',' || line_text, ',((?:[^,"]|"[^"]*"?)*)', 1)
        ] AS fields
    FROM landing_lines
)
