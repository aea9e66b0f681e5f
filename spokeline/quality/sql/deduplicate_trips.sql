SELECT * EXCLUDE (repeats),
    sum(repeats) OVER ride::BIGINT AS copies, count(*) OVER ride AS versions
FROM (SELECT *, count(*) AS repeats FROM canonical_trips WHERE ride_id IS NOT NULL GROUP BY ALL)
WINDOW ride AS (PARTITION BY layout, ride_id)
QUALIFY row_number() OVER (
    PARTITION BY layout, ride_id
    ORDER BY ended_at DESC, rideable_type DESC, started_at DESC,
        start_station_name DESC, start_station_id DESC, end_station_name DESC, end_station_id DESC,
        start_lat DESC, start_lng DESC, end_lat DESC, end_lng DESC,
        member_casual DESC, gender DESC, birthyear DESC, tripduration DESC) = 1
