SELECT t.* EXCLUDE (layout)
    REPLACE (s.lat AS start_lat, s.lng AS start_lng, e.lat AS end_lat, e.lng AS end_lng)
FROM canonical_trips t
LEFT JOIN station_positions s ON s.station_id = t.start_station_id
LEFT JOIN station_positions e ON e.station_id = t.end_station_id
WHERE layout = 'l1'
