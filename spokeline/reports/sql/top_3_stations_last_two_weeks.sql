SELECT start_date, start_station_id, start_station_name, count(*) AS station_count,
    row_number() OVER (
        PARTITION BY start_date
        ORDER BY station_count DESC, start_station_id, start_station_name NULLS FIRST)::INT AS rank
FROM trips
WHERE start_station_id IS NOT NULL AND start_date >= (SELECT max(start_date) - 14 FROM trips)
GROUP BY start_date, start_station_id, start_station_name
QUALIFY rank <= 3
