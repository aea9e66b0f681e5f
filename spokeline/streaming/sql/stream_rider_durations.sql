SELECT 'gender' AS dimension, gender AS segment, count(*) AS trip_count,
    avg(tripduration) AS avg_trip_duration
FROM trips WHERE gender IN ('Male', 'Female') GROUP BY gender
UNION ALL
SELECT 'age', age::VARCHAR, count(*), avg(tripduration)
FROM trips WHERE age BETWEEN 16 AND 100 GROUP BY age HAVING count(*) >= 10
