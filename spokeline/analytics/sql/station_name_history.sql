WITH daily_names AS (
    SELECT start_station_id AS station_id, start_date, start_station_name AS station_name
    FROM trips
    WHERE station_id IS NOT NULL AND start_date IS NOT NULL AND station_name IS NOT NULL
    GROUP BY station_id, start_date, station_name
    QUALIFY row_number() OVER (
        PARTITION BY station_id, start_date ORDER BY count(*) DESC, station_name) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY start_date)
        - row_number() OVER (PARTITION BY station_id, station_name ORDER BY start_date) AS run
    FROM daily_names
), periods AS (
    SELECT station_id, station_name, min(start_date) AS valid_from, count(*) AS active_days
    FROM runs GROUP BY station_id, station_name, run
)
SELECT station_id, row_number() OVER in_order::INT AS version, station_name, valid_from,
    lead(valid_from) OVER in_order AS valid_to, active_days
FROM periods
WINDOW in_order AS (PARTITION BY station_id ORDER BY valid_from)
