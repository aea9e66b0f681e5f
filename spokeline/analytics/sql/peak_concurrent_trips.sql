-- Every trip is cut into one piece for each date on which it is under way.
WITH pieces AS (
    SELECT started_at, ended_at,
        unnest(range(start_date::TIMESTAMP, ended_at, INTERVAL 1 DAY)) AS midnight
    FROM trips WHERE ended_at > started_at
), events AS (
    SELECT greatest(started_at, midnight) AS instant, 1 AS step FROM pieces
    UNION ALL
    SELECT ended_at, -1 FROM pieces WHERE ended_at < midnight + INTERVAL 1 DAY
), levels AS (
    SELECT instant::DATE AS trip_date,
        sum(step) OVER (PARTITION BY instant::DATE ORDER BY instant)::BIGINT AS peak_trips,
        instant AS peak_at
    FROM events
)
SELECT * FROM levels
QUALIFY row_number() OVER (PARTITION BY trip_date ORDER BY peak_trips DESC, peak_at) = 1
