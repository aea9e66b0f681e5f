SELECT year, month,
    row_number() OVER (
        PARTITION BY year, month
        ORDER BY count(*) DESC, start_station_id, end_station_id)::INT AS rank,
    start_station_id, end_station_id, count(*) AS trip_count, avg(tripduration) AS avg_trip_duration
FROM trips
WHERE start_date IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY year, month, start_station_id, end_station_id
QUALIFY rank <= 10
