WITH scoped AS (
    SELECT 'location' AS scope, pickup_location, started, ended
    FROM timed_facts
    WHERE pickup_location IS NOT NULL
    UNION ALL
    SELECT 'all', NULL, started, ended FROM timed_facts
),
levels AS (
    SELECT
        scope,
        pickup_location,
        sum(step) OVER (PARTITION BY scope, pickup_location ORDER BY moment)::BIGINT
            AS peak_rentals,
        moment AS peak_time
    FROM (SELECT *, unnest([started, ended]) AS moment, unnest([1, -1]) AS step FROM scoped)
)
SELECT *
FROM levels
QUALIFY row_number() OVER (
    PARTITION BY scope, pickup_location ORDER BY peak_rentals DESC, peak_time
) = 1
