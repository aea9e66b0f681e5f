SELECT start_date, avg(tripduration) AS avg_trip_duration FROM trips GROUP BY start_date
