WITH ages AS (
    SELECT age, avg(tripduration) AS avg_trip_duration, count(*) AS trip_count
    FROM trips
    WHERE age BETWEEN 16 AND 100
    GROUP BY age
    HAVING trip_count >= 10
)
(SELECT *, 'longest' AS category FROM ages ORDER BY avg_trip_duration DESC NULLS LAST, age LIMIT 10)
UNION ALL
(SELECT *, 'shortest' FROM ages ORDER BY avg_trip_duration NULLS FIRST, age LIMIT 10)
