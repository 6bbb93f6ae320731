WITH sites AS (
    SELECT location_id, count(pickup_text) AS pickups
    FROM positions LEFT JOIN facts ON location_id = pickup_text
    GROUP BY location_id
),
others AS (
    SELECT here, there, km, pickups AS their_pickups
    FROM distances JOIN sites ON location_id = there
    WHERE here <> there
)
SELECT
    location_id,
    pickups,
    count(*) FILTER (km <= 10) AS neighbours,
    coalesce(sum(their_pickups) FILTER (km <= 10), 0)::BIGINT AS neighbour_pickups,
    first(there ORDER BY km, there) AS nearest_location_id,
    min(km) AS nearest_km
FROM sites LEFT JOIN others ON location_id = here
GROUP BY location_id, pickups
