SELECT report, outcome, count(*) AS trip_count, count(*) / (SELECT count(*) FROM trips) AS share
FROM (
    SELECT
        CASE WHEN tripduration IS NULL THEN 'no_duration' ELSE 'used' END
            AS average_trip_duration_per_day,
        'used' AS trips_per_day,
        CASE WHEN start_station_id IS NULL THEN 'no_start_station' ELSE 'used' END
            AS most_popular_starting_station_per_month,
        CASE WHEN start_date IS NULL THEN 'no_start_date'
            WHEN start_date < max(start_date) OVER () - 14 THEN 'too_early'
            WHEN start_station_id IS NULL THEN 'no_start_station'
            ELSE 'used' END AS top_3_stations_last_two_weeks,
        CASE WHEN gender IS NULL THEN 'no_gender'
            WHEN gender NOT IN ('Male', 'Female') THEN 'other_gender'
            ELSE 'used' END AS gender_trip_duration_analysis,
        CASE WHEN age IS NULL THEN 'no_age'
            WHEN age NOT BETWEEN 16 AND 100 THEN 'implausible_age'
            WHEN count(*) OVER (PARTITION BY age) < 10 THEN 'rare_age'
            ELSE 'used' END AS top_ages_longest_shortest_trips
    FROM trips
) UNPIVOT (outcome FOR report IN (COLUMNS(*)))
GROUP BY report, outcome
