WITH cells AS (
    SELECT
        file_name,
        is_header,
        unnest(fields) AS field,
        generate_subscripts(fields, 1)::INT AS position
    FROM delivered_lines
    WHERE file_name IN ('rental_transactions.csv', 'locations.csv', 'vehicles.csv', 'users.csv')
),
headers AS (
    SELECT file_name, position, field AS column_name
    FROM (SELECT *, count(*) AS uses FROM cells WHERE is_header GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY file_name, position ORDER BY uses DESC, field) = 1
),
fitting AS (
    SELECT
        file_name,
        position,
        CASE
            WHEN bool_and(field SIMILAR TO '[+-]?\d+' AND try_cast(field AS INT) IS NOT NULL)
                THEN 'int'
            WHEN bool_and(field SIMILAR TO '[+-]?\d+' AND try_cast(field AS BIGINT) IS NOT NULL)
                THEN 'bigint'
            WHEN bool_and(field SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN 'double'
            WHEN bool_and(
                field SIMILAR TO '\d{4}-\d\d-\d\d' AND try_strptime(field, '%Y-%m-%d') IS NOT NULL
            ) THEN 'date'
            WHEN bool_and(
                field SIMILAR TO '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?'
                AND try_strptime(field, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) IS NOT NULL
            ) THEN 'timestamp'
        END AS inferred_type
    FROM cells
    WHERE NOT is_header AND field <> ''
    GROUP BY file_name, position
)
SELECT file_name, position, column_name, coalesce(inferred_type, 'string') AS inferred_type
FROM headers LEFT JOIN fitting USING (file_name, position)
