WITH instants AS (
    SELECT start_station_id, started_at, count(*) AS departures,
        started_at > lag(started_at) OVER (PARTITION BY start_station_id ORDER BY started_at)
            + INTERVAL 10 MINUTE AS follows_pause
    FROM l2_rows
    WHERE start_station_id IS NOT NULL AND started_at IS NOT NULL
    GROUP BY start_station_id, started_at
), numbered AS (
    SELECT *, count(*) FILTER (follows_pause)
        OVER (PARTITION BY start_station_id ORDER BY started_at) AS spell
    FROM instants
)
SELECT start_station_id, min(started_at) AS first_departure, max(started_at) AS last_departure,
    sum(departures)::BIGINT AS departures
FROM numbered
GROUP BY start_station_id, spell
HAVING sum(departures) >= 2
