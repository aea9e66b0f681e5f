WITH days AS {{analytics/daily_series}}
SELECT d.start_date, d.trip_count, median(p.trip_count) AS expected_count,
    if(d.trip_count > expected_count, 'high', 'low') AS direction
FROM days d JOIN days p ON d.start_date - p.start_date IN (7, 14, 21, 28)
GROUP BY d.start_date, d.trip_count
HAVING count(*) >= 2 AND (d.trip_count > 2 * expected_count OR d.trip_count < expected_count / 2)
