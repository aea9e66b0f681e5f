"""Geospatial analyses of the coordinates recorded in the newer trip layout."""
