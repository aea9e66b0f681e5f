"""Test data builders and plain Python reference implementations of the jobs."""
