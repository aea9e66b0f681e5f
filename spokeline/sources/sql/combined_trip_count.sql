SELECT (SELECT count(*) FROM trips_l1) AS l1_rows,
    (SELECT count(*) FROM trips_l2) AS l2_rows,
    (SELECT count(*) FROM trips) AS total_rows
