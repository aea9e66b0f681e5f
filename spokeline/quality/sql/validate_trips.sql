SELECT layout,
    [reason FOR reason IN [
        CASE WHEN ride_id IS NULL THEN 'no_ride_id' END,
        CASE WHEN started_at IS NULL THEN 'bad_start' END,
        CASE WHEN ended_at IS NULL THEN 'bad_end' END,
        CASE WHEN tripduration IS NULL OR tripduration <= 0 THEN 'bad_duration' END,
        CASE WHEN start_station_id IS NULL THEN 'no_start_station' END,
        CASE WHEN birthyear NOT BETWEEN 1919 AND 2003 THEN 'bad_age' END
    ] IF reason IS NOT NULL] AS reasons,
    * EXCLUDE (layout)
FROM canonical_trips
WHERE len(reasons) > 0
