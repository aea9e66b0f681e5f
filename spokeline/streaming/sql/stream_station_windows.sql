WITH departures AS (
    SELECT DISTINCT ride_id, start_station_id, started_at FROM messages
    WHERE ride_id IS NOT NULL AND start_station_id IS NOT NULL
        AND sent_at <= started_at + INTERVAL 2 HOUR
), in_windows AS (
    SELECT start_station_id,
        time_bucket(INTERVAL 15 MINUTE, started_at) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM departures
)
SELECT start_station_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS departures
FROM in_windows
GROUP BY start_station_id, window_start
