WITH spans AS (
    SELECT bikeid, started_at, ended_at,
        max(ended_at) OVER (
            PARTITION BY bikeid ORDER BY started_at, ended_at
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until
    FROM l1_rows WHERE bikeid IS NOT NULL AND ended_at > started_at
)
SELECT bikeid, count(*) AS trip_count, min(started_at) AS first_start, max(ended_at) AS last_end,
    sum(greatest(date_diff('second', greatest(started_at, covered_until), ended_at), 0))::BIGINT
        AS busy_seconds,
    greatest(max(date_diff('second', covered_until, started_at)), 0) AS longest_idle_seconds,
    busy_seconds / date_diff('second', first_start, last_end) AS utilization
FROM spans
GROUP BY bikeid
