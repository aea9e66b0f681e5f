SELECT started_at::DATE AS start_date,
    count(*) AS trip_count,
    count(*) - count(seconds) AS unreadable_count,
    count(seconds) FILTER (tripduration LIKE '%,%') AS comma_count,
    count(*) FILTER (abs(seconds - date_diff('second', started_at, ended_at)) > 1) AS mismatch_count,
    avg(seconds) AS avg_trip_duration,
    avg(seconds) FILTER (tripduration NOT LIKE '%,%') AS avg_without_comma_rows
FROM l1_rows
GROUP BY start_date
