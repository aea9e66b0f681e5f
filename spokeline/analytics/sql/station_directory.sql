WITH activity AS (
    SELECT station_id, min(seen_at) AS first_seen, max(seen_at) AS last_seen,
        count(*) FILTER (is_start) AS departures, count(*) FILTER (NOT is_start) AS arrivals
    FROM trip_ends WHERE station_id IS NOT NULL GROUP BY station_id
), usual_names AS (
    SELECT station_id, station_name
    FROM trip_ends WHERE station_name IS NOT NULL GROUP BY station_id, station_name
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, station_name) = 1
)
SELECT station_id, station_name, lat, lng, first_seen, last_seen, departures, arrivals
FROM activity LEFT JOIN usual_names USING (station_id) LEFT JOIN station_positions USING (station_id)
