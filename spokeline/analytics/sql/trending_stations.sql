WITH counts AS (
    SELECT start_station_id,
        count(*) FILTER (days_ago <= 14) AS recent_count,
        count(*) FILTER (days_ago BETWEEN 15 AND 29) AS earlier_count,
        recent_count - earlier_count AS change
    FROM (SELECT *, max(start_date) OVER () - start_date AS days_ago FROM trips)
    WHERE start_station_id IS NOT NULL
    GROUP BY start_station_id
)
SELECT if(change > 0, 'rising', 'falling') AS category,
    row_number() OVER (
        PARTITION BY change > 0 ORDER BY abs(change) DESC, start_station_id)::INT AS rank, *
FROM counts
WHERE change <> 0
QUALIFY rank <= 10
