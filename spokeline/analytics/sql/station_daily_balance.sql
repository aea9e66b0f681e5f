SELECT station_id, seen_at::DATE AS activity_date,
    count(*) FILTER (is_start) AS departures, count(*) FILTER (NOT is_start) AS arrivals,
    arrivals - departures AS net_flow,
    sum(net_flow) OVER (PARTITION BY station_id ORDER BY activity_date)::BIGINT AS running_net
FROM trip_ends
WHERE station_id IS NOT NULL AND seen_at IS NOT NULL
GROUP BY station_id, activity_date
