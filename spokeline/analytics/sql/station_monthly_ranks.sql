SELECT year, month, start_station_id, start_station_name, count(*) AS station_count,
    rank() OVER by_count::INT AS rank, dense_rank() OVER by_count::INT AS dense_rank,
    count(*) / sum(count(*)) OVER (PARTITION BY year, month) AS share
FROM trips
WHERE start_station_id IS NOT NULL
GROUP BY year, month, start_station_id, start_station_name
WINDOW by_count AS (PARTITION BY year, month ORDER BY count(*) DESC)
