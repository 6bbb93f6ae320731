SELECT
    *,
    returns - pickups AS net_flow,
    sum(returns - pickups) OVER (PARTITION BY location_id ORDER BY calendar_date)::BIGINT AS balance
FROM (
    SELECT
        location_id,
        moment::DATE AS calendar_date,
        count(*) FILTER (is_pickup) AS pickups,
        count(*) FILTER (NOT is_pickup) AS returns
    FROM desk_events
    GROUP BY ALL
)
