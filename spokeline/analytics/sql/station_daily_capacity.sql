SELECT station_id, activity_date, greatest(-min(balance), 0)::BIGINT AS bikes_needed,
    greatest(max(balance), 0)::BIGINT AS docks_needed
FROM (
    SELECT station_id, seen_at::DATE AS activity_date,
        sum(CASE WHEN is_start THEN -1 ELSE 1 END)
            OVER (PARTITION BY station_id, seen_at::DATE ORDER BY seen_at) AS balance
    FROM trip_ends
    WHERE station_id IS NOT NULL AND seen_at IS NOT NULL)
GROUP BY station_id, activity_date
