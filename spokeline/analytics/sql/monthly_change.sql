WITH months AS (
    SELECT year, month, count(*) AS trip_count, count(DISTINCT start_date) AS active_days
    FROM trips WHERE start_date IS NOT NULL GROUP BY year, month
)
SELECT m.*, coalesce(p.trip_count, 0) AS previous_count,
    100 * (m.trip_count - p.trip_count) / p.trip_count AS change_percent
FROM months m LEFT JOIN months p ON 12 * p.year + p.month + 1 = 12 * m.year + m.month
