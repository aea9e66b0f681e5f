SELECT cells_per_degree,
    floor(lat * cells_per_degree)::BIGINT AS cell_y, floor(lng * cells_per_degree)::BIGINT AS cell_x,
    count(*) AS trip_count, count(*) - count(station_id) AS dockless_count,
    avg(tripduration) AS avg_trip_duration
FROM (SELECT *, unnest([10, 100, 1000]) AS cells_per_degree FROM trip_ends WHERE is_start AND valid)
GROUP BY cells_per_degree, cell_y, cell_x
