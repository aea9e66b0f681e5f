SELECT grouping(month_start, member_casual, rideable_type, gender)::INT AS level,
    month_start, member_casual, rideable_type, gender,
    count(*) AS trip_count, avg(tripduration) AS avg_trip_duration,
    count(DISTINCT start_station_id) AS start_stations
FROM (SELECT *, date_trunc('month', start_date)::DATE AS month_start FROM trips)
GROUP BY CUBE (month_start, member_casual, rideable_type, gender)
HAVING trip_count > 0
