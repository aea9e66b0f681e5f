WITH typed AS (
    SELECT *, if(isodow(start_date) >= 6, 'weekend', 'weekday') AS day_type
    FROM trips WHERE started_at IS NOT NULL
)
SELECT day_type, hour(started_at)::INT AS hour, count(*) AS trip_count,
    count(*) / any_value(dates) AS trips_per_day, avg(tripduration) AS avg_trip_duration
FROM typed
JOIN (SELECT day_type, count(DISTINCT start_date) AS dates FROM typed GROUP BY ALL) USING (day_type)
GROUP BY day_type, hour
