SELECT start_date, count(*) AS duration_count,
    quantile_cont(tripduration, 0.5) AS p50,
    quantile_cont(tripduration, 0.9) AS p90,
    quantile_cont(tripduration, 0.99) AS p99,
    max(tripduration) AS max_duration
FROM trips
WHERE tripduration IS NOT NULL
GROUP BY start_date
