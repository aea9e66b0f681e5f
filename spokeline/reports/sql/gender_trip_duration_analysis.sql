SELECT gender, avg(tripduration) AS avg_trip_duration, count(*) AS trip_count
FROM trips
WHERE gender IN ('Male', 'Female')
GROUP BY gender
