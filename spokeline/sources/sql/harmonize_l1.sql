SELECT * EXCLUDE (layout) FROM canonical_trips WHERE layout = 'l1'
