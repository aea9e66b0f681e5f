SELECT year, month, start_station_id, start_station_name, count(*) AS station_count
FROM trips
WHERE start_station_id IS NOT NULL
GROUP BY year, month, start_station_id, start_station_name
QUALIFY row_number() OVER (
    PARTITION BY year, month
    ORDER BY station_count DESC, start_station_id, start_station_name NULLS FIRST) = 1
