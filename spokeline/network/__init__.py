"""Graph analyses with stations as nodes and observed routes as edges."""
