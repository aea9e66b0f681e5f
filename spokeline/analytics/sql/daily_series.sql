WITH calendar AS (
    SELECT unnest(generate_series(min(start_date), max(start_date), INTERVAL 1 DAY))::DATE
        AS start_date
    FROM trips
)
SELECT start_date, count(layout) AS trip_count, count(tripduration) AS durations,
    sum(tripduration) AS seconds
FROM calendar LEFT JOIN trips USING (start_date)
GROUP BY start_date
