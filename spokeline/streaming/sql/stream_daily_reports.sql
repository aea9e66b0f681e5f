SELECT started_at::DATE AS start_date, count(*) AS trip_count, avg(tripduration) AS avg_trip_duration
FROM latest_messages
GROUP BY start_date
