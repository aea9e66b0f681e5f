SELECT station_id, first(station_id) OVER spellings AS usual_id, sightings,
    first(sightings) OVER spellings AS usual_sightings
FROM (
    SELECT station_id, count(*) AS sightings
    FROM trip_ends
    WHERE regexp_full_match(station_id, ' *\d+(\.0*)? *')
    GROUP BY station_id)
WINDOW spellings AS (
    PARTITION BY ltrim(regexp_extract(station_id, '\d+'), '0') ORDER BY sightings DESC, station_id)
QUALIFY station_id <> usual_id
