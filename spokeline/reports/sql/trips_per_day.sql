SELECT start_date, count(*) AS trip_count FROM trips GROUP BY start_date
