SELECT year, month,
    CASE WHEN lower(trim(member_casual, ' ')) IN ('subscriber', 'member') THEN 'member'
        WHEN lower(trim(member_casual, ' ')) IN ('customer', 'casual') THEN 'casual'
        ELSE 'unknown' END AS rider_type,
    count(*) AS trip_count,
    count(*) / sum(count(*)) OVER (PARTITION BY year, month) AS share,
    avg(tripduration) AS avg_trip_duration
FROM trips
GROUP BY year, month, rider_type
