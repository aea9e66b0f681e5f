WITH bike_trips AS (
    SELECT * FROM l1_rows
    WHERE bikeid IS NOT NULL AND started_at IS NOT NULL
        AND from_station_id IS NOT NULL AND to_station_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY bikeid, started_at ORDER BY from_station_id, to_station_id) = 1
), handovers AS (
    SELECT bikeid, lag(to_station_id) OVER (PARTITION BY bikeid ORDER BY started_at) AS taken_from,
        from_station_id AS brought_to
    FROM bike_trips
)
SELECT taken_from, brought_to, count(*) AS relocations, count(DISTINCT bikeid) AS bikes
FROM handovers
WHERE taken_from <> brought_to
GROUP BY taken_from, brought_to
