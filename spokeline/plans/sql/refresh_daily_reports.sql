WITH all_versions AS (
    SELECT start_date, t.tripduration, true AS was_in, m.ride_id IS NULL AS is_in
    FROM trips t LEFT JOIN latest_messages m ON m.ride_id = t.ride_id
    UNION ALL
    SELECT started_at::DATE, tripduration, false, true FROM latest_messages
)
SELECT start_date,
    count(*) FILTER (was_in) AS previous_count,
    count(*) FILTER (is_in) AS trip_count,
    avg(tripduration) FILTER (is_in) AS avg_trip_duration,
    bool_or(was_in <> is_in) AS refreshed
FROM all_versions
GROUP BY start_date
