-- The tables that the statements of all packages build on.
WITH l1_rows AS (
    SELECT *,
        CASE WHEN regexp_full_match(start_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND start_time >= '0001' THEN try_cast(start_time AS TIMESTAMP) END AS started_at,
        CASE WHEN regexp_full_match(end_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND end_time >= '0001' THEN try_cast(end_time AS TIMESTAMP) END AS ended_at,
        trim(replace(tripduration, ',', ''), ' ') AS digits,
        CASE WHEN regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(digits AS DOUBLE)) THEN try_cast(digits AS DOUBLE) END AS seconds
    FROM trips_l1
), l2_rows AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(started_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND started_at >= '0001' THEN try_cast(started_at AS TIMESTAMP) END AS started_at,
        CASE WHEN regexp_full_match(ended_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND ended_at >= '0001' THEN try_cast(ended_at AS TIMESTAMP) END AS ended_at)
    FROM trips_l2
), canonical_trips AS (
    SELECT 'l1' AS layout, trip_id::VARCHAR AS ride_id, 'classic_bike' AS rideable_type,
        started_at, ended_at,
        from_station_name AS start_station_name, from_station_id::VARCHAR AS start_station_id,
        to_station_name AS end_station_name, to_station_id::VARCHAR AS end_station_id,
        NULL::DOUBLE AS start_lat, NULL::DOUBLE AS start_lng,
        NULL::DOUBLE AS end_lat, NULL::DOUBLE AS end_lng,
        usertype AS member_casual, gender, birthyear, seconds AS tripduration
    FROM l1_rows
    UNION ALL BY NAME
    SELECT 'l2' AS layout, *, date_diff('second', started_at, ended_at)::DOUBLE AS tripduration
    FROM l2_rows
), trips AS (
    SELECT *, started_at::DATE AS start_date, ended_at::DATE AS end_date,
        month(started_at)::INT AS month, year(started_at)::INT AS year, day(started_at)::INT AS day,
        try_cast(2019 - birthyear::BIGINT AS INT) AS age
    FROM canonical_trips
), trip_ends AS (
    SELECT *, lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND (lat <> 0 OR lng <> 0) AS valid
    FROM (
        SELECT ride_id, tripduration, true AS is_start, start_station_id AS station_id,
            start_station_name AS station_name, started_at AS seen_at,
            start_lat AS lat, start_lng AS lng
        FROM trips
        UNION ALL
        SELECT ride_id, tripduration, false, end_station_id, end_station_name, ended_at,
            end_lat, end_lng
        FROM trips)
), station_positions AS (
    SELECT station_id, count(*) AS points,
        list_sort(list(lat))[(count(*) + 1) // 2] AS lat,
        list_sort(list(lng))[(count(*) + 1) // 2] AS lng
    FROM trip_ends
    WHERE station_id IS NOT NULL AND valid
    GROUP BY station_id
), messages AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(sent_at)) AS sent_at,
        make_timestamp(epoch_us(started_at)) AS started_at,
        make_timestamp(epoch_us(ended_at)) AS ended_at)
    FROM trip_feed
), latest_messages AS (
    SELECT * FROM messages
    WHERE ride_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY sent_at DESC, message_id DESC) = 1
), csv_records AS (
    -- The fields are null for a line that is empty or has broken quoting.
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        CASE WHEN line_text <> ''
            AND regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",][^,]*)?)+')
        THEN [
            nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
        ] END AS fields
    FROM trip_csv_lines
)
