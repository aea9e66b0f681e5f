SELECT report, position::INT AS position, start_date, year, month, start_station_id,
    start_station_name, gender, age, category, rank, station_count, trip_count, avg_trip_duration
FROM (
    SELECT 'average_trip_duration_per_day' AS report, *,
        row_number() OVER (ORDER BY start_date NULLS FIRST) AS position
    FROM {{reports/average_trip_duration_per_day}}
    UNION ALL BY NAME
    SELECT 'trips_per_day' AS report, *,
        row_number() OVER (ORDER BY start_date NULLS FIRST) AS position
    FROM {{reports/trips_per_day}}
    UNION ALL BY NAME
    SELECT 'most_popular_starting_station_per_month' AS report, *,
        row_number() OVER (ORDER BY year NULLS FIRST, month) AS position
    FROM {{reports/most_popular_starting_station_per_month}}
    UNION ALL BY NAME
    SELECT 'top_3_stations_last_two_weeks' AS report, *,
        row_number() OVER (ORDER BY start_date, rank) AS position
    FROM {{reports/top_3_stations_last_two_weeks}}
    UNION ALL BY NAME
    SELECT 'gender_trip_duration_analysis' AS report, *,
        row_number() OVER (ORDER BY avg_trip_duration DESC NULLS LAST, gender) AS position
    FROM {{reports/gender_trip_duration_analysis}}
    UNION ALL BY NAME
    SELECT 'top_ages_longest_shortest_trips' AS report, *,
        row_number() OVER (ORDER BY category,
            CASE WHEN category = 'longest' THEN avg_trip_duration END DESC NULLS LAST,
            avg_trip_duration NULLS FIRST, age) AS position
    FROM {{reports/top_ages_longest_shortest_trips}})
