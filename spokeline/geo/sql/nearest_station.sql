WITH dockless AS (
    SELECT ride_id, lat AS start_lat, lng AS start_lng
    FROM trip_ends WHERE is_start AND valid AND station_id IS NULL
), in_reach AS (
    -- 500 m are less than 0.005 degrees of latitude.
    SELECT start_lat, start_lng, station_id, points,
        2 * 6371000 * asin(least(1, sqrt(
            sin(radians(lat - start_lat) / 2) ** 2
            + cos(radians(start_lat)) * cos(radians(lat))
                * sin(radians(lng - start_lng) / 2) ** 2))) AS distance_m
    FROM dockless JOIN station_positions ON lat BETWEEN start_lat - 0.005 AND start_lat + 0.005
    WHERE distance_m <= 500
    QUALIFY distance_m <= min(distance_m) OVER (PARTITION BY start_lat, start_lng) + 0.001
), nearest AS (
    SELECT * FROM in_reach
    QUALIFY row_number() OVER (PARTITION BY start_lat, start_lng ORDER BY points DESC, station_id) = 1
)
SELECT dockless.*, station_id AS nearest_station_id, distance_m
FROM dockless LEFT JOIN nearest USING (start_lat, start_lng)
