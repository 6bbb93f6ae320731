SELECT
    file_path,
    nullif(fields[1], '') AS rental_id,
    nullif(fields[2], '') AS user_id,
    nullif(fields[3], '') AS vehicle_id,
    nullif(fields[4], '') AS rental_start_time,
    nullif(fields[5], '') AS rental_end_time,
    CASE WHEN fields[6] SIMILAR TO '[+-]?\d+'
        THEN try_cast(fields[6] AS INT) END AS pickup_location,
    CASE WHEN fields[7] SIMILAR TO '[+-]?\d+'
        THEN try_cast(fields[7] AS INT) END AS dropoff_location,
    CASE WHEN fields[8] SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
        THEN try_cast(fields[8] AS DOUBLE) END AS total_amount
FROM delivered_lines
WHERE file_name = 'rental_transactions.csv' AND NOT is_header AND NOT is_blank
