SELECT ride_id, rideable_type, started_at, tripduration,
    CASE WHEN abs(start_lat) <= 90 AND abs(start_lng) <= 180 AND (start_lat <> 0 OR start_lng <> 0)
        AND abs(end_lat) <= 90 AND abs(end_lng) <= 180 AND (end_lat <> 0 OR end_lng <> 0)
    THEN 2 * 6371000 * asin(least(1, sqrt(
        sin(radians(end_lat - start_lat) / 2) ** 2
        + cos(radians(start_lat)) * cos(radians(end_lat))
            * sin(radians(end_lng - start_lng) / 2) ** 2))) END AS distance_m,
    CASE WHEN tripduration > 0 THEN 3.6 * distance_m / tripduration END AS speed_kmh
FROM trips
WHERE layout = 'l2'
