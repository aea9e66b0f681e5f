-- A reading is five hours behind UTC if that instant shows it on the zone's clocks, else six.
WITH candidates AS (
    SELECT layout, ride_id, started_at, ended_at,
        timezone('US/Central', timezone('UTC', started_at + INTERVAL 5 HOUR)) = started_at
            AS starts_in_summer,
        timezone('US/Central', timezone('UTC', ended_at + INTERVAL 5 HOUR)) = ended_at
            AS ends_in_summer,
        timezone('US/Central', timezone('UTC', ended_at + INTERVAL 6 HOUR)) = ended_at
            AS ends_in_winter,
        started_at + to_hours(if(starts_in_summer, 5, 6)) AS started_utc,
        coalesce(ends_in_winter AND ended_at + INTERVAL 5 HOUR < started_utc, false) AS ends_later,
        ended_at + to_hours(if(ends_in_summer AND NOT ends_later, 5, 6)) AS ended_utc
    FROM trips
)
SELECT layout, ride_id, started_utc, ended_utc,
    date_diff('second', started_at, ended_at) AS clock_seconds,
    date_diff('second', started_utc, ended_utc) AS elapsed_seconds
FROM candidates
