SELECT *, pickups / nullif(sum(pickups) OVER (PARTITION BY location_id), 0) AS pickup_share
FROM (
    SELECT
        location_id,
        isodow(moment)::INT AS weekday,
        hour(moment)::INT AS hour_of_day,
        count(*) FILTER (is_pickup) AS pickups,
        count(*) FILTER (NOT is_pickup) AS returns
    FROM desk_events
    GROUP BY ALL
)
