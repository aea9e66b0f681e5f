SELECT start_date, trip_count,
    avg(trip_count) OVER week AS avg_trips_7d,
    sum(seconds) OVER week / sum(durations) OVER week AS avg_duration_7d,
    sum(trip_count) OVER (ORDER BY start_date)::BIGINT AS cumulative_trips
FROM {{analytics/daily_series}}
WINDOW week AS (ORDER BY start_date ROWS 6 PRECEDING)
