SELECT start_station_id, start_station_name, count(*) AS station_count FROM trips GROUP BY ALL
