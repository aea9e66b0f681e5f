SELECT * EXCLUDE (layout) FROM canonical_trips
