WITH routes AS (
    SELECT start_station_id, end_station_id, count(*) AS route_trips,
        list_sort(list(tripduration))[(count(*) + 3) // 4] AS q1,
        list_sort(list(tripduration))[(3 * count(*) + 3) // 4] AS q3
    FROM trips WHERE tripduration > 0
    GROUP BY start_station_id, end_station_id
)
SELECT ride_id, started_at, start_station_id, end_station_id, tripduration, route_trips,
    q3 + 3 * (q3 - q1) AS upper_limit
FROM trips JOIN routes USING (start_station_id, end_station_id)
WHERE route_trips >= 10 AND tripduration > upper_limit
