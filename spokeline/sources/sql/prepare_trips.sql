SELECT * EXCLUDE (layout) FROM trips
