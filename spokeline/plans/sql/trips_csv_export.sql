SELECT * EXCLUDE (layout) REPLACE (
    nullif(ride_id, '') AS ride_id,
    nullif(rideable_type, '') AS rideable_type,
    nullif(start_station_name, '') AS start_station_name,
    nullif(start_station_id, '') AS start_station_id,
    nullif(end_station_name, '') AS end_station_name,
    nullif(end_station_id, '') AS end_station_id,
    nullif(member_casual, '') AS member_casual,
    nullif(gender, '') AS gender)
FROM canonical_trips
